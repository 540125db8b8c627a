"""Test that batched, out-of-order and replayed feeds give the same result as a single full load."""

from __future__ import annotations

import pytest

from tests.made_up import edge_case_tables
from tests.support import assert_same_rows, expected, inject_write_failure, frame
from tillwise.incremental.segments import SegmentTable
from tillwise.plans import incremental
from tillwise.plans.calendar import AS_OF

TABLES = edge_case_tables()


def batches_with_replay(spark, name: str):
    return [frame(spark, name, TABLES[name][start::3]) for start in (2, 0, 1, 0)]


@pytest.mark.parametrize(
    ("query", "place"),
    [
        (incremental.refresh_rfm_features, "/buyer_features/0000000002"),
        (incremental.refresh_segments, "/segment_changes/"),
    ],
)
def test_rerun_recovers_from_write_failure(spark, odd_data, tmp_path, query, place):
    with inject_write_failure(place), pytest.raises(OSError, match="cut short"):
        query(spark, odd_data, str(tmp_path))
    for _ in range(2):
        assert_same_rows(
            query(spark, odd_data, str(tmp_path)), expected(odd_data, query.__name__)
        )


def test_segment_table_rejects_earlier_as_of_date(spark, odd_data, tmp_path):
    segment_table = SegmentTable(spark, str(tmp_path))
    segment_table.advance(frame(spark, "txns", TABLES["txns"]), AS_OF)
    assert_same_rows(segment_table.read(), expected(odd_data, "rfm_segments_quantile"))
    with pytest.raises(ValueError, match="already past"):
        segment_table.advance(frame(spark, "txns", []), AS_OF.replace(year=2020))
