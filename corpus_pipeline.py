"""Five-stage pipeline that turns raw documents into a training mix.

Each stage takes the session, the previous stage's full output, and the input table directory. Its
result is written as Parquet to the shared checkpoint directory, so losing an executor never
recomputes an earlier stage. Empty input yields empty output. Extra columns pass through, except
those set by the mixing stage: ``n_tokens``, ``epoch``, ``weight``, ``exponent`` and ``position``.
"""

from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession

from marginbook.llm import jobs
from marginbook.llm.boilerplate import strip_boilerplate
from marginbook.llm.decontamination import drop_contaminated
from marginbook.llm.mixing import mix_sources
from marginbook.llm.simhash import drop_near_duplicates
from marginbook.sources.files import materialize, materialized


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged as toxic by a classifier trained on confirmed cases.

    Each row is scored on its full text only. Null text is treated as empty.
    """
    model = jobs.toxicity_model(docs, jobs.read(spark, sf_dir, "labels"))
    return docs.filter(model.score() < jobs.TOXICITY_THRESHOLD)


def remove_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that are repeated within a source, and update ``n_chars``.

    Duplicates and near-duplicates of a page count once, so their text is preserved for the next
    stage to deduplicate. No rows are dropped, even if their text is null or ends up empty.
    """
    return jobs.with_char_count(strip_boilerplate(docs, near_copies_once=True))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by SimHash cluster, keeping the row with the smallest id.

    Exact duplicates share a cluster, as do all texts without words.
    """
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with at least 5% benchmark overlap. Documents without words are kept."""
    return drop_contaminated(docs, jobs.read(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample small sources and downsample large ones, excluding documents without words."""
    return mix_sources(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("line_dedup", remove_boilerplate),
    ("simhash_dedup", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("mixing", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the training mix.

    Each checkpoint is released once the next one is written, so scratch space never holds more
    than two copies of the corpus.
    """
    docs = jobs.read(spark, sf_dir, "documents")
    *upstream_stages, final_stage = (stage for _, stage in STAGES)
    with ExitStack() as checkpoints:
        for stage in upstream_stages:
            with checkpoints.pop_all():
                docs = checkpoints.enter_context(
                    materialized(stage(spark, docs, sf_dir))
                )
        return materialize(final_stage(spark, docs, sf_dir))
