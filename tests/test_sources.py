from __future__ import annotations

import gzip
from datetime import date
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from tests.support import get_physical_plan
from tillwise.sources.csv_files import read_csv_with_inferred_schema, read_lines
from tillwise.sources.exports import export_csv, export_parquet
from tillwise.sources.keyed_table import KeyedTable
from tillwise.sources.scratch import (
    materialize,
    create_scratch_folder,
    short_lived_scratch,
)
from tillwise.sources.tables import create_local_dataframe

DDL = "id int, text string"


@pytest.fixture
def table(spark, tmp_path):
    return KeyedTable(spark, str(tmp_path), DDL, ["id"], compact_after=4, buckets=1)


@pytest.fixture
def rows(spark):
    return lambda text_by_id: create_local_dataframe(spark, text_by_id.items(), DDL)


def test_reads_return_latest_row_per_key(table, rows):
    assert table.last_batch is None and table.read().collect() == []
    table.seed(lambda: rows({1: "a", 2: "b"})).seed(lambda: rows({9: "ignored"}))
    table.insert(rows({3: "c"}))
    table.upsert(rows({1: "x", 3: None}))
    table.upsert(rows({1: "y", 4: "d"}))
    assert dict(table.read().collect()) == {1: "y", 2: "b", 3: None, 4: "d"}
    assert dict(table.read(before=3).collect()) == {1: "x", 2: "b", 3: None}
    assert dict(table.lookup(rows({1: "", 2: "", 8: ""})).collect()) == {1: "y", 2: "b"}
    assert dict(table.changes(after=2).collect()) == {1: "y", 4: "d"}


def test_uncommitted_batch_is_ignored_and_retry_replaces_previous_attempt(
    table, rows, tmp_path
):
    table.replace(rows({1: "a"}))
    table.upsert(rows({1: "half written", 2: "half written"}))
    next(tmp_path.glob("*-upserts/_SUCCESS")).unlink()
    assert table.last_batch == 0 and dict(table.read().collect()) == {1: "a"}
    table.upsert(rows({2: "first try"}), 1)
    table.upsert(rows({3: "second try"}), 1)
    assert dict(table.read().collect()) == {1: "a", 3: "second try"}
    with pytest.raises(ValueError, match="already past"):
        table.upsert(rows({4: "from a stream that lost its checkpoint"}), 0)


def test_table_is_compacted_at_batch_threshold(table, rows):
    table.replace(rows({0: "kept"}))
    for version in range(1, 5):
        table.upsert(rows({1: f"v{version}"}))
    assert all("-folded/" in path for path in table.read().inputFiles())
    assert dict(table.read().collect()) == {0: "kept", 1: "v4"}
    assert dict(table.changes(after=3).collect()) == {1: "v4"}
    assert table.obsolete_folders() == []

    table.upsert(rows({1: "v5"}))
    obsolete_folders = table.obsolete_folders()
    assert len(obsolete_folders) == 5
    active_files = table.read().inputFiles() + table.read(before=5).inputFiles()
    assert not any(
        folder in path for folder in obsolete_folders for path in active_files
    )


@pytest.mark.usefixtures("as_if_large")
def test_small_batch_reads_and_rewrites_only_affected_bucket(spark, rows, tmp_path):
    table = KeyedTable(spark, str(tmp_path), DDL, ["id"], buckets=8)
    batch_df = rows({7: "new"})
    table.replace(rows(dict.fromkeys(range(200), "old")))
    files = set(table.read().inputFiles())
    (scanned_file,) = table.lookup(batch_df).inputFiles()
    table.upsert(batch_df)
    assert len(files) == 8 and files - set(table.read().inputFiles()) == {scanned_file}
    assert "Exchange" not in get_physical_plan(table.read())
    assert dict(table.read().collect()) == dict.fromkeys(range(200), "old") | {7: "new"}

    table.upsert(rows({8: "retried"}), 1)
    assert dict(table.read().filter("text != 'old'").collect()) == {8: "retried"}


def test_bucket_compaction_depends_on_change_ratio(table, rows, monkeypatch):
    monkeypatch.setattr("tillwise.sources.keyed_table.MIN_FOLD_BYTES", 0)
    table.replace(rows({key: f"a{key}" for key in range(5_000)}))
    table.upsert(rows({key: f"b{key}" for key in range(50)}))
    assert len(
        table.read().inputFiles()
    ) == 2 and "SortMergeJoin" not in get_physical_plan(table.read())
    table.upsert(rows({key: f"c{key}" for key in range(2_000)}))
    assert len(table.read().inputFiles()) == 1 and table.read().count() == 5_000


def test_table_is_rebucketed_when_buckets_exceed_size_limit(
    spark, rows, tmp_path, monkeypatch
):
    table = KeyedTable(spark, str(tmp_path), DDL, ["id"])
    table.replace(rows({0: "first"}))
    monkeypatch.setattr("tillwise.sources.keyed_table.LARGE_BUCKET_BYTES", 1_000)
    table.insert(rows({key: str(key) for key in range(1, 1_000)}))
    assert len(table.read().inputFiles()) >= 8 and table.read().count() == 1_000
    assert table.lookup(rows({0: ""})).collect() == [(0, "first")]
    assert table.changes(after=0).count() == 999 and table.read(before=1).count() == 1


def test_scratch_uses_checkpoint_dir_and_cleans_up_only_scoped_folders(spark):
    materialized_df = materialize(spark.range(3))
    with short_lived_scratch(spark):
        scoped_dir = Path(urlparse(create_scratch_folder(spark)).path)
        assert scoped_dir.is_dir()
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert scoped_dir.parent == Path(urlparse(checkpoint_dir).path)
    assert not scoped_dir.exists() and materialized_df.count() == 3


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_scratch_requires_checkpoint_dir_on_cluster(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_exports_overwrite_only_their_own_output(spark, rows, tmp_path):
    (tmp_path / "notes.txt").write_text("mine")
    texts = {1: ' a,"b" ', 2: None, 3: "🎁"}
    export_csv(rows({9: "old"}), str(tmp_path), "texts")
    assert dict(export_csv(rows(texts), str(tmp_path), "texts").collect()) == texts
    export_parquet(rows({9: "old"}), str(tmp_path), "parts", "id")
    assert (
        dict(export_parquet(rows(texts), str(tmp_path), "parts", "id").collect())
        == texts
    )
    assert (tmp_path / "notes.txt").read_text() == "mine"


def test_lines_are_numbered_across_splits_and_files(spark, tmp_path):
    input_lines = ["header", "", *(f"line {number}" for number in range(3_000))]
    (tmp_path / "a b+c%.csv").write_bytes("\r\n".join(input_lines).encode("utf-8-sig"))
    (tmp_path / "b.csv.gz").write_bytes(gzip.compress(b"header\nlast\n"))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        lines = sorted(read_lines(spark, str(tmp_path)).collect())
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    expected_rows = [
        ("a b+c%.csv", number, text) for number, text in enumerate(input_lines, start=1)
    ]
    expected_rows += [("b.csv.gz", 1, "header"), ("b.csv.gz", 2, "last")]
    assert lines == [
        (line_id, *row) for line_id, row in enumerate(expected_rows, start=1)
    ]


def test_csv_schema_inference(spark, tmp_path):
    (tmp_path / "t.csv").write_text("id,amount,day,code\n1,2.5,2024-01-31,2024-01-01\n")
    df = read_csv_with_inferred_schema(spark, str(tmp_path), date_columns=["day"])
    assert df.collect() == [(1, 2.5, date(2024, 1, 31), "2024-01-01")]
