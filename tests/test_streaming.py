"""Each stream is delivered in several files, fails in the middle of a batch, and is resumed."""

from __future__ import annotations

import os
import shutil
from pathlib import Path
from unittest import mock

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.made_up import arrow_table, edge_case_tables, write_exports, write_tables
from tests.support import (
    SQL,
    assert_same_rows,
    to_pandas_by_customer,
    expected,
    inject_write_failure,
    frame,
    run_sql,
)
from tillwise.ingest.warehouse import Warehouse
from tillwise.plans import streaming
from tillwise.plans.calendar import AS_OF
from tillwise.schemas import CLUSTER_COUNTERS, CLUSTER_FEATURES, CUSTOMERS, TXNS
from tillwise.sources.tables import read_tables, stream_table
from tillwise.streaming.alerts import LiveHighValueAlerts
from tillwise.streaming.clusters import LiveClusters
from tillwise.streaming.features import LiveFeatures
from tillwise.streaming.ingest import ingest_export

TABLES = edge_case_tables()


def append_stream_file(folder: Path, name: str, rows) -> None:
    """Add one more file to a table that is read as a stream."""
    files = folder / f"{name}.parquet"
    files.mkdir(exist_ok=True)
    pq.write_table(
        arrow_table(name, rows), files / f"{len(list(files.iterdir()))}.parquet"
    )


def write_static_tables(folder: Path, *streamed: str) -> None:
    for name in TABLES.keys() - set(streamed):
        pq.write_table(arrow_table(name, TABLES[name]), folder / f"{name}.parquet")


def remove_last_commit(location: Path) -> None:
    """Leave the checkpoint as a crash would between storing a batch and acknowledging it."""
    last = max(
        location.glob("**/checkpoint/commits/[0-9]*"), key=lambda path: int(path.name)
    )
    last.unlink()
    last.with_name(f".{last.name}.crc").unlink(missing_ok=True)


@pytest.mark.parametrize(
    ("query", "feed", "output"),
    [
        (streaming.stream_rfm_features, "txns", "/live_features/"),
        (streaming.stream_rfm_segments, "txn_feed", "/live_segments/"),
        (streaming.stream_segment_daily_revenue, "txn_feed", "/daily_revenue/"),
        (streaming.stream_high_value_alerts, "txn_feed", "/alerts/"),
        (streaming.stream_persona_assignment, "behavior_feed", "/live_personas/"),
    ],
)
def test_nothing_is_lost_or_doubled(spark, odd_data, tmp_path, query, feed, output):
    def run():
        return query(spark, str(tmp_path), f"{tmp_path}/job")

    write_static_tables(tmp_path, feed)
    append_stream_file(tmp_path, feed, TABLES[feed][0::3])
    run()
    append_stream_file(tmp_path, feed, TABLES[feed][1::3])
    with inject_write_failure(output), pytest.raises(
        StreamingQueryException, match="cut short"
    ):
        run()
    run()
    remove_last_commit(tmp_path)
    append_stream_file(tmp_path, feed, TABLES[feed][2::3])
    assert_same_rows(run(), expected(odd_data, query.__name__))


def test_a_running_stream_publishes_the_changed_buyers(spark, tmp_path):
    job = LiveFeatures(spark, f"{tmp_path}/job")
    append_stream_file(
        tmp_path, "txns", [(number, number, *[None] * 5) for number in (1, 2)]
    )
    query = job.start(
        stream_table(spark, str(tmp_path), "txns"), every="100 milliseconds"
    )
    try:
        query.processAllAvailable()
        assert job.read().count() == 2
        frame(spark, "txns", [(3, 2, *[None] * 5)]).coalesce(1).write.parquet(
            f"{tmp_path}/txns.parquet", mode="append"
        )
        query.processAllAvailable()
    finally:
        query.stop()
    assert job.table.changes(after=1).collect() == [(2, None, 2, None)]


def test_late_purchases_move_and_remove_an_alert(spark, tmp_path):
    start = min(row[-1] for row in TABLES["txn_feed"])
    history = frame(
        spark, "txns", [(1, 1, None, 50, *[None] * 3), (2, 2, None, 50, *[None] * 3)]
    )
    job = LiveHighValueAlerts(history, f"{tmp_path}/job")

    def alerts_after(minute: int, amount: int):
        purchase = (
            minute,
            1,
            None,
            amount,
            None,
            None,
            None,
            start.replace(minute=minute),
        )
        append_stream_file(tmp_path, "txn_feed", [purchase])
        job.start(stream_table(spark, str(tmp_path), "txn_feed")).awaitTermination()
        return job.read().select("txn_id", "total_spend").collect()

    with mock.patch.object(job, "timeline", mock.Mock(wraps=job.timeline)) as timeline:
        assert alerts_after(30, 60) == [(30, 110)]
        assert alerts_after(40, -500) == [(30, 110)]
        timeline.lookup.assert_not_called()
        assert alerts_after(20, 51) == [(20, 101)]
        timeline.lookup.assert_called_once()
    assert alerts_after(10, -61) == []
    assert alerts_after(50, 501) == [(50, 101)]


def test_csv_files_are_loaded_as_they_land_whatever_their_date(
    spark, odd_data, tmp_path
):
    def run():
        return streaming.stream_csv_ingest(spark, f"{tmp_path}/in", f"{tmp_path}/out")

    def land(name: str) -> None:
        shutil.copy(tmp_path / "all" / "txns" / name, tmp_path / "in" / "txns")

    write_exports(tmp_path / "all")
    shutil.copytree(tmp_path / "all" / "customers", tmp_path / "in" / "customers")
    (tmp_path / "in" / "txns").mkdir()
    land("txns_0.csv")
    run()
    remove_last_commit(tmp_path)
    land("txns_1.csv")
    os.utime(tmp_path / "in" / "txns" / "txns_1.csv", (0, 86_400))
    assert_same_rows(run(), expected(odd_data, "stream_csv_ingest"))
    refused = f"SELECT * FROM ({SQL['load_rejects']}) WHERE source_table ^@ 'txns'"
    rejects = Warehouse(spark, f"{tmp_path}/out").rejects(TXNS)
    assert_same_rows(rejects, run_sql(odd_data, refused))


@pytest.mark.parametrize("files_per_batch", [1, None])
def test_the_file_that_landed_first_wins_whatever_its_name(
    spark, tmp_path, files_per_batch
):
    (tmp_path / "txns").mkdir()
    for hour, (name, amount) in enumerate(
        {"t_9.csv": 10, "t_10.csv": 99}.items(), start=1
    ):
        (tmp_path / "txns" / name).write_text(f"header\n5,,,{amount},,,\nbad\n")
        os.utime(tmp_path / "txns" / name, (0, 3_600 * hour))
    warehouse = Warehouse(spark, f"{tmp_path}/out")
    warehouse.create(CUSTOMERS)
    ingest_export(
        warehouse, TXNS, str(tmp_path), None, files_per_batch
    ).awaitTermination()
    assert warehouse.read(TXNS).select("txn_id", "amount").collect() == [(5, 10)]
    assert sorted(
        warehouse.rejects(TXNS).select("line_id", "file_name", "reason").collect()
    ) == [
        (3, "t_9.csv", "malformed"),
        (5, "t_10.csv", "repeated_key"),
        (6, "t_10.csv", "malformed"),
    ]


def test_loose_csv_files_are_streamed_too(spark, tmp_path):
    (tmp_path / "customers.csv").write_text("header\n1,,,,,\n")
    (tmp_path / "transactions.csv").write_text("header\n5,1,,,,,\n")
    loaded = streaming.stream_csv_ingest(spark, str(tmp_path), f"{tmp_path}/out")
    assert loaded.select("txn_id", "file_name").collect() == [(5, "transactions.csv")]


def test_drifting_centres_stay_the_means_of_their_members(spark, odd_data, tmp_path):
    feeds = ("txn_feed", "behavior_feed")

    def run() -> LiveClusters:
        tables = read_tables(spark, odd_data, "txns", "behavior")
        job = LiveClusters(*tables, f"{tmp_path}/job", AS_OF, k=4)
        streams = (
            stream_table(spark, str(tmp_path), name, files_per_batch=1)
            for name in feeds
        )
        job.start(*streams).awaitTermination()
        return job

    for name in feeds:
        append_stream_file(tmp_path, name, TABLES[name][0::2])
        append_stream_file(tmp_path, name, TABLES[name][1::2])
    with inject_write_failure("/cluster_sums/0000000002"), pytest.raises(
        StreamingQueryException
    ):
        run()
    job = run()

    centres = job.read().toPandas().set_index("kmeans_cluster").sort_index()
    (as_of,) = set(centres.as_of)
    assert (as_of - max(row[-1] for row in TABLES["txn_feed"]).date()).days == 1
    latest = f"""
        SELECT customer_id, DATE '{as_of}' - max(txn_date), count(*), sum(amount)::DOUBLE,
               {", ".join(CLUSTER_COUNTERS)}
        FROM ({SQL["append_txn_feed"]}) LEFT JOIN ({SQL["upsert_behavior"]}) USING (customer_id)
        WHERE customer_id IS NOT NULL GROUP BY ALL"""
    features = to_pandas_by_customer(run_sql(odd_data, latest)).fillna(0)
    members = to_pandas_by_customer(
        job.members.read().where("kmeans_cluster IS NOT NULL")
    ).kmeans_cluster
    assert members.index.equals(features.index)
    assert list(centres.customers) == list(features.groupby(members).size())
    np.testing.assert_allclose(
        centres[list(CLUSTER_FEATURES)], features.groupby(members).mean()
    )
    assert (centres.drift > 0).all() and "High-Value" in set(centres.cluster_label)


def test_a_large_purchase_moves_its_buyer_to_the_nearest_cluster(spark, tmp_path):
    booked_at = min(row[-1] for row in TABLES["txn_feed"])
    txns = [
        (buyer, buyer, None, 1_000 * (buyer % 5), *[None] * 3) for buyer in range(50)
    ]
    feed = [(99, 0, None, 3_100, None, None, None, booked_at)]
    folder = write_tables(tmp_path, {"txns": txns, "txn_feed": feed})
    clusters = streaming.stream_cluster_updates(spark, folder).toPandas()
    assert list(clusters.first_customers) == [10] * 5
    assert list(clusters.customers) == [9, 10, 10, 11, 10]
    assert list(clusters.monetary) == pytest.approx(
        [0, 1_000, 2_000, 33_100 / 11, 4_000]
    )
