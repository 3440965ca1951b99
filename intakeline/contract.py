"""The complaint table contract: record fields, declared types and column roles.

The contract is a small, fixed description of a table (one entry per column),
so it is read once to the driver and used to build column expressions.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import types as T

# The nineteen fields of a complaint record, in store order.
RECORD_FIELDS: tuple[str, ...] = (
    "complaint_id",
    "date_received",
    "date_sent_to_company",
    "product",
    "sub_product",
    "issue",
    "sub_issue",
    "company",
    "state",
    "zip_code",
    "tags",
    "company_response",
    "company_public_response",
    "consumer_consent_provided",
    "submitted_via",
    "timely",
    "consumer_disputed",
    "complaint_what_happened",
    "has_narrative",
)

# Columns the store adds to each record when it is appended.
LOAD_COLUMNS: tuple[str, ...] = ("source_file", "loaded_at")

# Hidden partition column of a store written by month.
MONTH_COLUMN = "received_month"

KEY = "complaint_id"
TARGET = "consumer_disputed"
CATEGORY_FEATURES: tuple[str, ...] = ("company_response", "consumer_consent_provided", "submitted_via")
TEXT_FEATURE = "issue"
DATE_RECEIVED = "date_received"
DATE_SENT = "date_sent_to_company"
DERIVED_NUMERIC = "diff_in_days"

# Label values that can train the model, in index order (No -> 0.0, Yes -> 1.0).
LABELS: tuple[str, ...] = ("No", "Yes")

# Reason written on every row of the rejected column set.
REJECTED_MESSAGE = "Contains many missing values"

RECORD_SCHEMA = T.StructType([T.StructField(name, T.StringType(), True) for name in RECORD_FIELDS])

_TYPE_NAMES = {"string": T.StringType(), "timestamp": T.TimestampType(), "double": T.DoubleType()}


@dataclass(frozen=True)
class ColumnRole:
    name: str
    position: int | None
    declared_type: str | None
    role: str
    required: bool
    required_for_prediction: bool


@dataclass(frozen=True)
class TableContract:
    """Column roles of a table; built from a ``column_roles`` table or the default preset."""

    columns: tuple[ColumnRole, ...] = field(default_factory=tuple)

    def names_with_role(self, role: str) -> list[str]:
        return [c.name for c in self.columns if c.role == role]

    @property
    def unwanted(self) -> list[str]:
        return self.names_with_role("unwanted")

    @property
    def required(self) -> list[str]:
        return [c.name for c in self.columns if c.required]

    @property
    def required_for_prediction(self) -> list[str]:
        return [c.name for c in self.columns if c.required_for_prediction]

    @property
    def declared(self) -> list[ColumnRole]:
        """Columns with a position in the declared schema, in position order."""
        return sorted((c for c in self.columns if c.position is not None), key=lambda c: c.position)

    @property
    def typed(self) -> list[ColumnRole]:
        return [c for c in self.columns if c.declared_type is not None]

    def spark_type(self, name: str) -> T.DataType:
        for c in self.columns:
            if c.name == name and c.declared_type is not None:
                return _TYPE_NAMES[c.declared_type]
        return T.StringType()

    def required_columns(self, mode: str = "train") -> list[str]:
        if mode == "train":
            return self.required
        if mode == "predict":
            return self.required_for_prediction
        raise ValueError(f"mode must be 'train' or 'predict', not {mode!r}")


def contract_from_table(column_roles: DataFrame) -> TableContract:
    """Read a ``column_roles`` table (one row per column, a few dozen at most)."""
    rows = column_roles.select(
        "column_name", "position", "declared_type", "role", "required", "required_for_prediction"
    ).collect()
    return TableContract(
        tuple(
            ColumnRole(
                r["column_name"],
                r["position"],
                r["declared_type"],
                r["role"],
                bool(r["required"]),
                bool(r["required_for_prediction"]),
            )
            for r in rows
        )
    )


def default_contract() -> TableContract:
    """The complaint contract, for callers without a ``column_roles`` table."""
    spec = [
        ("company_response", 1, "string", "category", True, True),
        ("consumer_consent_provided", 2, "string", "category", True, True),
        ("submitted_via", 3, "string", "category", True, True),
        ("timely", 4, "string", "passthrough", False, False),
        ("date_sent_to_company", 5, "timestamp", "date", True, True),
        ("date_received", 6, "timestamp", "date", True, True),
        ("company", 7, "string", "passthrough", False, False),
        ("issue", 8, "string", "text", True, True),
        ("product", 9, "string", "passthrough", False, False),
        ("state", 10, "string", "passthrough", False, False),
        ("zip_code", 11, "string", "passthrough", False, False),
        ("consumer_disputed", 12, "string", "target", True, False),
        ("complaint_id", None, None, "unwanted", False, False),
        ("sub_product", None, None, "unwanted", False, False),
        ("complaint_what_happened", None, None, "unwanted", False, False),
        ("company_public_response", None, None, "unused", False, False),
        ("diff_in_days", None, "double", "derived", False, False),
    ]
    return TableContract(tuple(ColumnRole(*s) for s in spec))


def table_columns(columns: list[str]) -> list[str]:
    """Columns of a store table as written: everything but the hidden month partition."""
    return [c for c in columns if c != MONTH_COLUMN]


def profiled_columns(columns: list[str]) -> list[str]:
    """Record columns of a store: everything but load metadata and the month partition."""
    hidden = set(LOAD_COLUMNS) | {MONTH_COLUMN}
    return [c for c in columns if c not in hidden]
