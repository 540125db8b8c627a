"""Small test tables covering edge cases. All data, including the corrupted text, is synthetic."""

from __future__ import annotations

import random
from collections.abc import Mapping, Sequence
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tillwise.schemas import BEHAVIOR, CUSTOMERS, SCHEMAS, TABLES, TXNS, TableSpec

WALK_IN_CUSTOMER_ID = 7
_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    "decimal(10,2)": pa.decimal128(10, 2),
}
_IDS = [-(2**63), -3, 0, *range(1, 110), 2**53, 2**53 + 1, 2**63 - 1]
_CATEGORIES = [
    "Grocery",
    "grocery",
    "Toys",
    "Toys ",
    "",
    "Décor",
    "Décor",
    "🎁",
    "￮",
    'a,"b',
]
_PAYMENTS = ["Card", "Cash", "cash", ""]
_CHANNELS = ["App", "Web", "In-Store", "App ", ""]
_AMOUNTS = [
    "0",
    "0.01",
    "-0.05",
    "10",
    "10",
    "10",
    "19.99",
    "100.01",
    "-250",
    "499",
    "2500.55",
]

_CUSTOMER_LINES = [
    "1,30,F,Pune,2021-01-01,App",
    "001,31,M,Pune,2021-01-01,Web",
    '" 2 ",+40,"M","Pune, East", 2021-02-28 ,"In-Store"',
    '3,,"",,,',
    '4,-1,Other,"say ""hi""",0001-01-01, App ',
    "5,2147483647,🎁🎁🎁🎁🎁🎁🎁🎁🎁🎁,x\\,1582-10-10,\\N",
    "6,2147483648,F,Pune,2021-01-01,App",
    "6,20,F,Pune,9999-12-31,Web",
    "7,20,F,# ,2024-02-29,null",
    "8,20,éééééé,Pune,2021-01-01,App",
    "9,20,F,Pune,2023-02-29,App",
    "10,20,F,Pune,0000-01-01,App",
    "11,20,F,Pune,2021-1-1,App",
    "12, ,F,Pune,2021-01-01,App",
    "13,\t20,F,Pune,2021-01-01,App",
    "14,٢٠,F,Pune,2021-01-01,App",
    "15,20.0,F,Pune,2021-01-01,App",
    "16,20 ,F,Pune,2021-01-01,App",
    ",20,F,Pune,2021-01-01,App",
    ",x,far too long a text,Pune,2021-01-01,App",
    ",20,far too long a text,Pune,2021-01-01,App",
    "9223372036854775807,20,F,Pune,2021-01-01,App",
    "9223372036854775808,20,F,Pune,2021-01-01,App",
    '17,20,F,5" wide,2021-01-01,App',
    '18,20,F,"open,2021-01-01,App',
    '19,20,F,"a"b,2021-01-01,App',
    '20,20,F, "a",2021-01-01,App',
    '21,20,F,"' + 'a""' * 20_000 + '",2021-01-01,App',
    '22,20,F,"""",2021-01-01,","',
    "23,20,F,Pune,2021-01-01",
    "24,20,F,Pune,2021-01-01,App,",
    "",
    ",".join(CUSTOMERS.columns),
]
_TXN_LINES = [
    "1,999,2024-01-01,5,Toys,Cash,",
    "1,1,2024-01-02,6,Toys,Cash,",
    "1,1,2024-01-02,6,Toys,Cash,",
    "2,,2024-01-03, -19.005 ,,,",
    "3,2,,99999999.994,Toys,Card,steady",
    "4,2,2024-01-03,99999999.995,Toys,Card,steady",
    "5,2,2024-01-03,-100000000,Toys,Card,steady",
    "6,2,2024-01-03," + "9" * 60 + ",Toys,Card,steady",
    "7,3,2024-01-03," + "0" * 50 + "1.004" + "9" * 50 + ",Toys,Card,steady",
    "8,3,2024-01-03,.5,Toys,Card,steady",
    "9,3,2024-01-03,5.,Toys,Card,steady",
    "10,3,2024-01-03,1e3,Toys,Card,steady",
    '11,3,2024-01-03,"1,299.00",Toys,Card,steady',
    "12,9,2024-01-03,5,Toys,Card,steady",
    "13,004,2024-01-03,+750,Toys,a payment that is too long,steady",
    *(
        f"{100 + n},{n % 9},2024-{n % 12 + 1:02}-11,{n * n}.5,C{n % 3},Cash,"
        for n in range(60)
    ),
    "100,1,2024-05-05,1,Toys,Cash,",
    "101,1,2024-05-05,1,Toys,Cash,",
]
_BEHAVIOR_LINES = [
    "1,1,2,3,4,5,6,7",
    "1,9,9,9,9,9,9,9",
    "2,,,,,,,",
    "3,7.0,2,3,4,5,6,7",
    "3,-7,02, 3,4,5,6,7",
    "999,1,2,3,4,5,6,7",
    "999,1,2,3,4,5,6,7",
    ",1,2,3,4,5,6,7",
    "4,1,2,3",
]


def arrow_table(name: str, rows: Sequence[Sequence]) -> pa.Table:
    """Build an Arrow table from rows using the named table's schema."""
    fields = (column.split() for column in SCHEMAS[name].split(", "))
    schema = pa.schema((column, _ARROW_TYPES[sql_type]) for column, sql_type in fields)
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def write_tables(folder: Path, tables: Mapping[str, Sequence[Sequence]]) -> str:
    """Write every table to ``folder`` as Parquet; those missing from ``tables`` are empty."""
    for name in SCHEMAS:
        pq.write_table(
            arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def export_lines(table: TableSpec) -> list[tuple]:
    """Return the numbered lines of three CSV exports, the last of which is header-only."""
    lines = {CUSTOMERS: _CUSTOMER_LINES, TXNS: _TXN_LINES, BEHAVIOR: _BEHAVIOR_LINES}[
        table
    ]
    files = [lines[: len(lines) // 2], lines[len(lines) // 2 :], []]
    records = [
        (f"{table.name}_{file_index}.csv", line_no, text)
        for file_index, file_lines in enumerate(files)
        for line_no, text in enumerate([",".join(table.columns), *file_lines], start=1)
    ]
    return [(line_id, *record) for line_id, record in enumerate(records, start=1)]


def write_exports(folder: Path) -> str:
    """Write the output of ``export_lines`` as CSV files, with one folder per table."""
    for table in TABLES:
        (folder / table.name).mkdir(parents=True)
        for _, file_name, _, text in export_lines(table):
            with open(folder / table.name / file_name, "a", encoding="utf-8") as file:
                print(text, file=file)
    return str(folder)


def edge_case_tables(seed: int = 1) -> dict[str, list[tuple]]:
    """Generate all tables with nulls, ties, refunds, extreme IDs, duplicates and one hot key."""
    rng = random.Random(seed)

    def choice_or_null(values):
        return None if rng.random() < 0.12 else rng.choice(values)

    def random_date(start: date, days: int) -> date | None:
        return choice_or_null(
            [start + timedelta(offset) for offset in range(0, days, 5)]
        )

    def random_timestamp() -> datetime:
        return datetime(2025, 1, 1, tzinfo=UTC) + timedelta(
            hours=11 * rng.randrange(12)
        )

    def make_txn(txn_id: int) -> tuple:
        customer_id = (
            WALK_IN_CUSTOMER_ID if rng.random() < 0.33 else choice_or_null(_IDS)
        )
        amount = choice_or_null(
            [
                Decimal(text)
                for text in _AMOUNTS[
                    : 8 if customer_id == WALK_IN_CUSTOMER_ID else None
                ]
            ]
        )
        details = (
            choice_or_null(_CATEGORIES),
            choice_or_null(_PAYMENTS),
            choice_or_null(["steady", "lapsed", ""]),
        )
        return (
            txn_id,
            customer_id,
            random_date(date(2023, 12, 3), 420),
            amount,
            *details,
        )

    def make_behavior(customer_id: int) -> tuple:
        return customer_id, *(choice_or_null(range(-1, 9)) for _ in range(7))

    def make_customer(customer_id: int) -> tuple:
        city = choice_or_null(["Pune", "pune", "", "Åre"])
        channel = choice_or_null(_CHANNELS)
        return (
            customer_id,
            choice_or_null([-1, 30]),
            choice_or_null("FM"),
            city,
            random_date(date(2024, 1, 1), 90),
            channel,
        )

    def duplicate_and_shuffle(rows: list[tuple]) -> list[tuple]:
        with_duplicates = rows + rng.choices(rows, k=len(rows) // 4)
        return rng.sample(with_duplicates, len(with_duplicates))

    sparse_txns = [
        (901, 500, *[None] * 5),
        (902, 501, date(1, 1, 1), None, "", "", None),
    ]
    new_customer_txn = (
        2001,
        600,
        None,
        Decimal(99_999),
        None,
        None,
        None,
        random_timestamp(),
    )
    fan_features = (20.0, 9.0, 3000.0, 6.0, 6.0, 5.0, 5.0, 5.0, 5.0)
    return {
        "customers": [make_customer(key) for key in [*rng.sample(_IDS, 95), 700, 701]],
        "txns": [*map(make_txn, range(900)), *sparse_txns],
        "behavior": [make_behavior(key) for key in [*rng.sample(_IDS, 90), 700, 800]],
        "txn_feed": duplicate_and_shuffle(
            [
                *((*make_txn(n), random_timestamp()) for n in range(880, 1300)),
                new_customer_txn,
            ]
        ),
        "txn_corrections": duplicate_and_shuffle(
            [
                (
                    correction_id,
                    random_timestamp(),
                    choice_or_null([True, False]),
                    *make_txn(rng.randrange(820, 1400, 3)),
                )
                for correction_id in range(300)
            ]
            + [(300, random_timestamp(), True, *sparse_txns[1])]
        ),
        "behavior_feed": duplicate_and_shuffle(
            [
                (n, random_timestamp(), *make_behavior(rng.choice([*_IDS, 600, 900])))
                for n in range(250)
            ]
        ),
        "personas": [
            (9, "Twin of the fan", *fan_features),
            (4, "Fan", *fan_features),
            (2, "Sleeper", 200.0, 2.0, 100.0, *[1.0] * 6),
            (3, "Regular", 30.0, 250.0, 900.0, *[3.0] * 6),
            (1, "Unusable", float("nan"), *fan_features[1:]),
            (5, "Unreachable", *fan_features[:-1], float("inf")),
        ],
        **{table.export_name: export_lines(table)[::-1] for table in TABLES},
    }
