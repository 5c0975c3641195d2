import corpus_pipeline
from marginbook.sources.files import exists, materialize
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df, generate_text

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
BENCHMARK_ITEM_TEXT = generate_text("item", 30)


def write_tables(spark, data_dir, rows, labels):
    tables = {
        "documents": make_documents_df(spark, rows, SCHEMA),
        "labels": spark.createDataFrame(labels, "doc_id long, toxic int"),
        "benchmark": spark.createDataFrame(
            [(1, BENCHMARK_ITEM_TEXT)], "item_id long, text string"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(f"{data_dir}/{name}.parquet")


def test_each_stage_processes_previous_stage_output(spark, data_dir):
    # "grumblesnarf" is a made-up stand-in for a toxic term.
    texts = {
        n: generate_text(n, 80) + " grumblesnarf" * 3 * (n < 40) for n in range(200)
    }
    texts |= {n: texts[n] + "\nSubscribe now" for n in range(100, 150)}
    texts |= {
        200: generate_text(100, 80).upper(),
        201: f"{generate_text(201, 80)} {BENCHMARK_ITEM_TEXT}",
    }
    rows = [
        (n, text, "en", "small" if n % 8 == 0 else "large", 0)
        for n, text in texts.items()
    ]
    edge_cases = [(n, text, None, None, None) for n, text in EDGE_CASE_ROWS]
    write_tables(
        spark, data_dir, rows + edge_cases, [(n, int(n < 40)) for n in range(0, 200, 2)]
    )

    docs_df, stage_outputs = spark.read.parquet(f"{data_dir}/documents.parquet"), {}
    columns = docs_df.columns
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.columns == columns
        docs_df = materialize(stage(spark, docs_df, data_dir))
        stage_outputs[name] = {
            row.doc_id: row for row in docs_df.filter("lang = 'en'").collect()
        }

    assert (
        set(stage_outputs["toxicity"])
        == set(stage_outputs["line_dedup"])
        == set(range(40, 202))
    )
    assert stage_outputs["line_dedup"][100][1:5] == (
        generate_text(100, 80),
        "en",
        "large",
        len(generate_text(100, 80)),
    )
    assert set(stage_outputs["simhash_dedup"]) == {*range(40, 200), 201}
    assert set(stage_outputs["decontamination"]) == set(range(40, 200))
    assert not docs_df.filter("source = 'small' AND epoch = 1").isEmpty()


def test_removes_duplicates_and_deletes_intermediate_outputs(
    spark, data_dir, monkeypatch
):
    rows = [
        (n, f"{generate_text(min(n, 20), 80)}\nSubscribe now", "en", "site", 0)
        for n in range(30)
    ]
    write_tables(spark, data_dir, rows, [])
    input_paths = []

    def spy_on(stage):
        def wrapper(spark, docs, sf_dir):
            input_paths.append(docs.inputFiles()[0])
            assert not any(exists(spark, path) for path in input_paths[1:-1])
            return stage(spark, docs, sf_dir)

        return wrapper

    stages = [(name, spy_on(stage)) for name, stage in corpus_pipeline.STAGES]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    actual = corpus_pipeline.run(spark, data_dir).select("doc_id", "text").collect()
    assert sorted(map(tuple, actual)) == [(n, generate_text(n, 80)) for n in range(21)]
    assert [exists(spark, path) for path in input_paths] == [
        True,
        False,
        False,
        False,
        False,
    ]


def test_keeps_one_near_duplicate_with_its_article_intact(spark, data_dir):
    article = generate_text("article", 2000)
    texts = [f"{article}\nviewed {n} times" for n in range(3)] + [
        generate_text(n, 80) for n in range(100)
    ]
    rows = [
        (n, f"{text}\nSubscribe now", "en", "site", 0) for n, text in enumerate(texts)
    ]
    write_tables(spark, data_dir, rows, [])
    actual = dict(
        corpus_pipeline.run(spark, data_dir).select("doc_id", "text").collect()
    )
    assert actual == {n: text for n, text in enumerate(texts) if n not in (1, 2)}


def test_empty_corpus_produces_empty_output(spark, data_dir):
    write_tables(spark, data_dir, [], [])
    assert corpus_pipeline.run(spark, data_dir).collect() == []
