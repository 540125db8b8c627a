"""Tests for CSV ingestion, using synthetic invalid lines."""

from __future__ import annotations

from pathlib import Path
from urllib.parse import urlparse

import pytest

from tests.made_up import write_exports, write_tables
from tests.support import (
    assert_same_rows,
    expected,
    inject_write_failure,
    plans_of_writes,
)
from tillwise.ingest.warehouse import Warehouse
from tillwise.plans import ingest
from tillwise.schemas import CUSTOMERS, TABLES, TXNS
from tillwise.sources.csv_files import read_lines

HEADER = ",".join(CUSTOMERS.columns)


def assert_loaded_once(warehouse: Warehouse, data_dir: str) -> None:
    assert_same_rows(warehouse.rejects(*TABLES), expected(data_dir, "load_rejects"))
    for table in TABLES:
        assert_same_rows(
            warehouse.read(table), expected(data_dir, f"load_{table.export_name}")
        )


def test_rejected_lines_get_first_matching_reason(spark, tmp_path):
    reasons = {
        "1,9,2024-01-01,5,,,": "unknown_customer",
        "1,1,2024-01-01,5,,,": None,
        "01,1,2024-01-01,6,,,": "repeated_key",
        ",9,2024-01-01,5,,,": "missing_key",
        ",9,2024-01-01,5,," + "x" * 21 + ",": "too_long",
        ",9,01-01-2024,5,," + "x" * 21 + ",": "bad_value",
        ',9,01-01-2024,5,7" screen,,': "malformed",
        "2,,,,,,": None,
    }
    (tmp_path / "customers.csv").write_text(f"{HEADER}\n1,,,,,\n")
    (tmp_path / "transactions.csv").write_text("\n".join(["header", *reasons]))
    (tmp_path / "behavior.csv").write_text("header\n")
    rejects_df = ingest.load_rejects(spark, str(tmp_path)).select("line_text", "reason")
    assert dict(rejects_df.collect()) == {
        line: reason for line, reason in reasons.items() if reason
    }


def test_load_is_idempotent_after_write_failures(spark, odd_data, tmp_path):
    input_dir = write_exports(tmp_path / "in")
    warehouse = Warehouse(spark, f"{tmp_path}/out")
    for failure_path in ("/customers_rejects/load=1", "/txns/load=1"):
        with inject_write_failure(failure_path), pytest.raises(
            OSError, match="cut short"
        ):
            warehouse.load_exports(input_dir, *TABLES)
    for _ in range(2):
        assert_loaded_once(warehouse.load_exports(input_dir, *TABLES), odd_data)


def test_incremental_load_rejects_existing_key(spark, tmp_path):
    warehouse = Warehouse(spark, f"{tmp_path}/out")
    (tmp_path / "b.csv").write_text(f"{HEADER}\n1,30,,,,\n")
    warehouse.load(CUSTOMERS, read_lines(spark, f"{tmp_path}/*.csv"))
    (tmp_path / "a.csv").write_text(f"{HEADER}\n1,99,,,,\n2,40,,,,\n")
    warehouse.load(CUSTOMERS, read_lines(spark, f"{tmp_path}/*.csv"))
    assert sorted(row[:2] for row in warehouse.read(CUSTOMERS).collect()) == [
        (1, 30),
        (2, 40),
    ]
    rejects_df = warehouse.rejects(CUSTOMERS).select("file_name", "line_no", "reason")
    assert rejects_df.collect() == [("a.csv", 2, "repeated_key")]
    assert warehouse.line_counts(CUSTOMERS).collect() == [("customers_csv", 2, 1)]


def test_reloading_modified_file_loses_no_lines(spark, tmp_path):
    warehouse = Warehouse(spark, f"{tmp_path}/out")
    for lines in ("1,30,,,,\nbad\n2,40,,,,\nold", "1,99,,,,\nbad\n2,40,,,,\nnew"):
        (tmp_path / "customers.csv").write_text(f"{HEADER}\n{lines}\n")
        warehouse.load_exports(str(tmp_path))
    assert sorted(row[:2] for row in warehouse.read(CUSTOMERS).collect()) == [
        (1, 30),
        (2, 40),
    ]
    rejects_df = warehouse.rejects(CUSTOMERS).select("line_id", "line_text", "reason")
    assert sorted(rejects_df.collect()) == [
        (3, "bad", "malformed"),
        (5, "old", "malformed"),
        (7, "1,99,,,,", "repeated_key"),
        (10, "new", "malformed"),
    ]


def test_late_arriving_customer_releases_quarantined_line(spark, tmp_path):
    warehouse = Warehouse(spark, f"{tmp_path}/out")
    (tmp_path / "txns.csv").write_text("header\n5,2,,,,,\n5,2,,7,,,\n6,3,,,,,\n")
    for customer_id in (1, 2):
        (tmp_path / f"customers_{customer_id}.csv").write_text(
            f"{HEADER}\n{customer_id},,,,,\n"
        )
        warehouse.load_exports(str(tmp_path), TXNS)
    warehouse.declare("late")
    assert warehouse.line_counts(TXNS).collect() == [("txns_csv", 1, 2)]
    for rejects_df in (warehouse.rejects(TXNS), spark.table("late.txns_rejects")):
        reasons = sorted(rejects_df.select("line_id", "reason").collect())
        assert reasons == [(3, "repeated_key"), (4, "unknown_customer")]


@pytest.mark.usefixtures("as_if_large")
def test_lines_are_validated_once_without_shuffling_raw_text(spark, odd_data, tmp_path):
    with plans_of_writes() as writes:
        warehouse = Warehouse(spark, str(tmp_path)).load_exports(odd_data, *TABLES)
    assert_loaded_once(warehouse, odd_data)
    output_plans = [plan for path, plan in writes if "/load=1" in path]
    assert len(output_plans) == 6 and not any(
        "Exchange" in plan for plan in output_plans
    )
    assert not any("line_text" in plan for _, plan in writes if "Exchange" in plan)
    scratch_dirs = [
        Path(urlparse(path).path) for path, _ in writes if "/load=" not in path
    ]
    assert scratch_dirs and not any(directory.exists() for directory in scratch_dirs)


def test_headers_are_validated_by_column_name(spark, tmp_path):
    headers = {
        "swapped": '\ufeff"customer_id",gender,age,city,city,"a,""b",,Channel',
        "broken": 'customer_id,"age',
        "blank": "",
    }
    lines = [(n, name, 1, text) for n, (name, text) in enumerate(headers.items())]
    lines += [(7, "swapped", 1, HEADER), (8, "headless", 2, HEADER)]
    data_dir = write_tables(tmp_path, {"customers_csv": lines})
    audit_df = ingest.check_csv_headers(spark, data_dir)
    assert_same_rows(audit_df, expected(data_dir, "check_csv_headers"))
    assert {
        row.status for row in audit_df.filter("file_name != 'swapped'").collect()
    } == {"missing"}
    assert {
        row[2]: row[3:] for row in audit_df.filter("file_name = 'swapped'").collect()
    } == {
        "customer_id": (1, 1, "ok"),
        "age": (2, 3, "moved"),
        "gender": (3, 2, "moved"),
        "city": (4, 4, "repeated"),
        "signup_date": (5, None, "missing"),
        "channel": (6, None, "missing"),
        'a,"b': (None, 6, "unexpected"),
        "": (None, 7, "unexpected"),
        "Channel": (None, 8, "unexpected"),
    }


def test_missing_export_raises_file_not_found(spark, tmp_path):
    (tmp_path / "customers.csv").write_text(f"{HEADER}\n")
    with pytest.raises(FileNotFoundError, match="no export at .*txns"):
        ingest.load_txns_csv(spark, str(tmp_path))


def test_rejects_line_with_invalid_encoding(spark, tmp_path):
    (tmp_path / "customers.csv").write_text(
        f"{HEADER}\n1,,,Åre,,\n2,,,Are,,\n", "latin-1"
    )
    loaded_df = ingest.load_customers_csv(spark, str(tmp_path))
    assert [row.city for row in loaded_df.collect()] == ["Are"]


def test_strict_scan_accepts_only_fully_valid_files(spark, tmp_path):
    files = {
        "good": "1,30,,,,\n1,31,,,,\n",
        "bad": "2,30,,,,\n3,thirty,,,,\n\n",
        "bare": "",
    }
    for name, text in files.items():
        (tmp_path / f"customers_{name}.csv").write_text(f"{HEADER}\n{text}")
    for name in ("txns", "behavior"):
        (tmp_path / name).mkdir()
    file_status_df = ingest.scan_csv_strict(spark, str(tmp_path), f"{tmp_path}/out")
    assert sorted(file_status_df.drop("source_table").collect()) == [
        ("customers_bad.csv", 3, 2, 3, False),
        ("customers_bare.csv", 0, 0, None, True),
        ("customers_good.csv", 2, 0, None, True),
    ]
    accepted_df = spark.read.parquet(f"{tmp_path}/out/accepted/customers")
    assert sorted(row[:2] for row in accepted_df.collect()) == [(1, 30), (1, 31)]
