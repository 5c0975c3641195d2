import json
from pathlib import Path

import pytest

from marginbook.session import run_concurrently
from marginbook.sources import files
from marginbook.sources.store import MAX_LAYERS, OutputStore, Table
from tests.support import multiset, values


@pytest.fixture
def table(spark, output_dir):
    return OutputStore(spark, output_dir).table(
        "t", key=["k"], partition_by=["p"], sparse=["v"]
    )


@pytest.fixture
def frame(spark):
    return lambda *rows: spark.createDataFrame(list(rows), "k string, p string, v int")


def test_replace_matches_null_keys_and_can_delete_by_key(table, frame):
    table.append(frame(("a", "01", 1), ("a", "01", 2), ("b", "02", 3), (None, "02", 4)))
    table.replace(frame((None, "03", 0)))
    table.replace(frame(), keys=frame(("a", None, None)))
    table.append(frame(("a", "01", 9)))
    assert values(table.read()) == multiset(
        ("a", "01", 9), ("b", "02", 3), (None, "03", 0)
    )


def test_table_opens_by_path_and_compaction_preserves_rows(spark, table, frame):
    table.append(frame(("a", "1", 1), ("b", "1", 0)), batch=0)
    table.replace(frame(("a", "2", 2)), batch=1)
    reopened_table = Table(spark, table.path)
    expected = multiset(("a", "2", 2), ("b", "1", 0))
    assert (
        values(reopened_table.read())
        == values(reopened_table.compact().read())
        == expected
    )
    assert "p=2" in files.list_names(spark, reopened_table.latest_folder())
    assert table.append(frame(("c", "1", 1)), batch=1).read().count() == 2


def test_read_snapshot_is_unaffected_by_overwrite(table, frame):
    snapshot_df = table.overwrite(frame(("a", "1", 1))).read()
    table.overwrite(frame(("b", "1", 2)))
    assert (values(snapshot_df), values(table.read())) == (
        multiset(("a", "1", 1)),
        multiset(("b", "1", 2)),
    )


def test_interrupted_write_is_not_committed(table, frame, interrupt):
    table.append(frame(("a", "1", 1)))
    interrupt(lambda: table.replace(frame(("a", "1", 2))), "t", change=2)
    assert values(table.read(), "v") == multiset((1,))
    assert values(table.append(frame(("a", "1", 3))).read(), "v") == multiset(
        (1,), (3,)
    )


def test_reruns_leave_one_folder_per_partition_and_keep_empty_keys(
    spark, output_dir, frame
):
    layout = {"key": ["k", "p"], "partition_by": ["p"], "remembers_keys": True}
    table = OutputStore(spark, output_dir).table("t", **layout)
    keys_df = frame(("a", "1", 0), ("a", "2", 0), ("a", "3", 0))
    for run in range(5):
        table.replace(frame(("a", "1", run), ("a", "2", run)), keys_df)
    assert len(table.read().inputFiles()) == 2 and values(
        table.read(), "v"
    ) == multiset((4,), (4,))
    assert (
        values(table.keys(), "p")
        == values(table.compact().keys(), "p")
        == values(keys_df, "p")
    )


def test_many_batches_keep_reads_bounded(spark, output_dir, monkeypatch):
    table = OutputStore(spark, output_dir).table("t", key=["k"])
    expected = {}
    for batch in range(20):
        expected[batch * batch % 11] = batch
        table.replace(
            spark.sql(f"SELECT {batch * batch % 11} AS k, {batch} AS v"), batch=batch
        )
    read_calls, read_text = [], files.read_text
    monkeypatch.setattr(
        files, "read_text", lambda *args: read_calls.append(args) or read_text(*args)
    )
    df = table.read()
    assert values(df) == multiset(*expected.items())
    folders = {path.rpartition("/")[0] for path in df.inputFiles()}
    assert len(read_calls) == 1 and len(folders) <= 2 * MAX_LAYERS


def test_replace_rewrites_only_affected_partitions_and_removes_stale_rows(table, frame):
    partition_values = ["01", None, "a b/c=%41+"]
    table.append(
        frame(("c", "apart", 1), *((k, p, 0) for k in "ab" for p in partition_values))
    )
    files_before = set(table.read().inputFiles())
    df = table.replace(frame(("a", "01", 2))).read()
    assert values(df) == multiset(
        ("a", "01", 2), ("c", "apart", 1), *(("b", p, 0) for p in partition_values)
    )
    (unchanged_file,) = files_before & set(df.inputFiles())
    assert "/p=apart/" in unchanged_file and len(df.inputFiles()) == 4


def test_many_appends_keep_reads_bounded(table, frame):
    rows = [("a", "1", n) for n in range(MAX_LAYERS + 2)]
    for row in rows:
        df = table.append(frame(row)).read()
        assert len(df.inputFiles()) <= MAX_LAYERS
    assert values(df) == multiset(*rows)


def test_read_rejects_commit_marker_with_outdated_rows(table, frame):
    markers_dir = Path(table.append(frame(("a", "1", 1))).path, "markers")
    first_marker = json.loads((markers_dir / "1.json").read_text())
    (markers_dir / "2.json").write_text(
        json.dumps(first_marker | {"version": 2, "has_outdated": False})
    )
    assert values(table.read()) == multiset(("a", "1", 1))
    (markers_dir / "3.json").write_text(
        json.dumps(first_marker | {"version": 3, "has_outdated": True})
    )
    with pytest.raises(ValueError, match="compact it"):
        table.read()


def test_materialized_deletes_scratch_files_on_exit(spark):
    with files.materialized(spark.range(1)) as df:
        path = df.inputFiles()[0]
        assert files.exists(spark, path)
    assert not files.exists(spark, path)


def test_scratch_scope_deletes_only_folders_created_by_its_threads(spark):
    existing_folder = files.create_scratch_folder(spark)
    with files.scratch_scope(spark):
        scoped_folders = run_concurrently(
            spark, *[lambda: files.create_scratch_folder(spark)] * 2
        )
    folders = [existing_folder, *scoped_folders, files.create_scratch_folder(spark)]
    assert [files.exists(spark, folder) for folder in folders] == [
        True,
        False,
        False,
        True,
    ]


def test_invalid_table_operations_raise_errors(spark, table, frame):
    with pytest.raises(FileNotFoundError):
        table.read()
    table.append(frame())
    with pytest.raises(ValueError, match="other columns"):
        table.append(frame().withColumnRenamed("k", "key"))
    with pytest.raises(ValueError, match="another key"):
        Table(spark, table.path).append(frame())
    with pytest.raises(ValueError, match="no key"):
        Table(spark, table.path).replace(frame())


def test_scratch_folder_is_under_checkpoint_dir(spark):
    folder = files.create_scratch_folder(spark)
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert checkpoint_dir in folder
