"""Schemas of the input tables, their raw exports and their change feeds."""

from __future__ import annotations

from dataclasses import dataclass

# Decimal types for individual amounts and for aggregated amounts.
AMOUNT = "decimal(10,2)"
MONEY = "decimal(20,2)"

# Engagement counters, in the column order of the behavior table.
COUNTERS = (
    "app_sessions_30d",
    "pages_viewed_30d",
    "cart_abandons_30d",
    "wishlist_items",
    "support_tickets",
    "email_opens_30d",
    "referrals_made",
)
MEASURES = ("recency", "frequency", "monetary")
# Buyers are clustered on nine features: the RFM measures and all counters except support tickets.
CLUSTER_COUNTERS = tuple(name for name in COUNTERS if name != "support_tickets")
CLUSTER_FEATURES = MEASURES + CLUSTER_COUNTERS


@dataclass(frozen=True)
class FieldSpec:
    """A column with its Spark SQL type and, for strings, its maximum length in code points."""

    name: str
    type: str
    max_length: int | None = None


@dataclass(frozen=True)
class TableSpec:
    """The schema of an input table. The first field is its primary key."""

    name: str
    fields: tuple[FieldSpec, ...]
    needs_known_customer: bool = False

    @property
    def key(self) -> str:
        return self.fields[0].name

    @property
    def columns(self) -> tuple[str, ...]:
        return tuple(field.name for field in self.fields)

    @property
    def ddl(self) -> str:
        return ", ".join(f"{field.name} {field.type}" for field in self.fields)

    @property
    def export_name(self) -> str:
        """The dataset name for the table's raw CSV lines."""
        return f"{self.name}_csv"


CUSTOMERS = TableSpec(
    "customers",
    (
        FieldSpec("customer_id", "bigint"),
        FieldSpec("age", "int"),
        FieldSpec("gender", "string", 10),
        FieldSpec("city", "string", 30),
        FieldSpec("signup_date", "date"),
        FieldSpec("channel", "string", 20),
    ),
)
TXNS = TableSpec(
    "txns",
    (
        FieldSpec("txn_id", "bigint"),
        FieldSpec("customer_id", "bigint"),
        FieldSpec("txn_date", "date"),
        FieldSpec("amount", AMOUNT),
        FieldSpec("category", "string", 30),
        FieldSpec("payment", "string", 20),
        FieldSpec("true_segment", "string", 20),
    ),
    needs_known_customer=True,
)
BEHAVIOR = TableSpec(
    "behavior",
    (
        FieldSpec("customer_id", "bigint"),
        *(FieldSpec(name, "int") for name in COUNTERS),
    ),
    needs_known_customer=True,
)
TABLES = (CUSTOMERS, TXNS, BEHAVIOR)

LINE_COLUMNS = ("line_id", "file_name", "line_no", "line_text")
LINES_DDL = "line_id bigint, file_name string, line_no int, line_text string"

SCHEMAS = {
    **{table.name: table.ddl for table in TABLES},
    **{table.export_name: LINES_DDL for table in TABLES},
    "txn_feed": f"{TXNS.ddl}, booked_at timestamp",
    "txn_corrections": f"correction_id bigint, corrected_at timestamp, voided boolean, {TXNS.ddl}",
    "behavior_feed": f"refresh_id bigint, refreshed_at timestamp, {BEHAVIOR.ddl}",
    "personas": "persona_id bigint, persona string, "
    + ", ".join(f"{name} double" for name in CLUSTER_FEATURES),
}
