"""Definitions of the billing database's five business tables, and the related metadata schemas."""

import re
from collections.abc import Mapping
from dataclasses import dataclass, field, replace

_TABLE_NAME_PATTERN = re.compile(r"[A-Za-z_]\w*(\.[A-Za-z_]\w*)?", re.ASCII)

AUDIT_COLUMNS = {"created_at": "timestamp_ntz", "updated_at": "timestamp_ntz"}
DEFAULT_ID_TYPE = "bigint"


def validate_table_name(name: str) -> str:
    """Return ``name`` if it is safe to use in SQL and paths: an identifier, optionally schema-qualified."""
    if not _TABLE_NAME_PATTERN.fullmatch(name):
        raise ValueError(f"Not a valid table name: {name!r}")
    return name


def to_ddl(columns: Mapping[str, str]) -> str:
    """Format a mapping of column names to SQL types as a DDL schema string."""
    return ", ".join(f"`{name}` {sql_type}" for name, sql_type in columns.items())


def is_id_column(column: str) -> bool:
    """Return whether a column holds IDs. IDs are only compared, so they may be numbers or strings."""
    return column.endswith("_id")


@dataclass(frozen=True)
class Table:
    """A business table definition: its primary key and its known columns, in table order.

    Column order matters, because it breaks ties between equally recent versions of a record.
    """

    name: str
    key: str | None
    columns: Mapping[str, str] = field(compare=False)

    @property
    def id_columns(self) -> list[str]:
        """Names of the ID columns."""
        return [name for name in self.columns if is_id_column(name)]

    def with_ids(self, id_type: str) -> "Table":
        """Return a copy of the table whose ID columns have the given SQL type, such as ``string``."""
        return replace(
            self, columns={**self.columns, **dict.fromkeys(self.id_columns, id_type)}
        )

    @property
    def schema(self) -> str:
        """Schema of the source table."""
        return to_ddl(self.columns)

    @property
    def history_columns(self) -> dict[str, str]:
        """The source columns followed by ``batch_ts``, the timestamp of the backup run that copied the row."""
        return {**self.columns, "batch_ts": "timestamp_ntz"}

    @property
    def history_schema(self) -> str:
        """Schema of the table's backup history."""
        return to_ddl(self.history_columns)


def _define_audited_table(name: str, **columns: str) -> Table:
    """Define a table keyed by its first column, with the two audit timestamp columns appended."""
    return Table(name, next(iter(columns)), {**columns, **AUDIT_COLUMNS})


BILLING = _define_audited_table(
    "billing",
    billing_id="bigint",
    customer_id="bigint",
    bill_amount="decimal(18,2)",
    due_date="date",
    payment_date="date",
)
CUSTOMERS = _define_audited_table(
    "customer_information",
    customer_id="bigint",
    value_segment="string",
    connection_type="string",
    full_name="string",
    billing_address="string",
)
RATINGS = _define_audited_table(
    "customer_rating",
    rating_id="bigint",
    customer_id="bigint",
    rating="int",
    feedback="string",
)
DEVICES = _define_audited_table(
    "device_information",
    device_id="bigint",
    customer_id="bigint",
    handset_serial="string",
    brand="string",
)
PLANS = _define_audited_table("plans", tier="string", monthly_fee="decimal(18,2)")

BUSINESS_TABLES = (CUSTOMERS, BILLING, DEVICES, PLANS, RATINGS)
TABLES_BY_NAME = {table.name: table for table in BUSINESS_TABLES}

WATERMARK_TABLE = "etl_last_run_metadata"
WATERMARK_SCHEMA = "table_name string, last_run_date timestamp_ntz"
NOTIFICATION_SCHEMA = "batch_ts timestamp_ntz, table_name string, data_path string, posted_at_utc timestamp_ntz"
RECORD_SCHEMA = "object_key string, record_no bigint, record_text string"

# Sentinel value in manifests and notifications for a run that found no changed rows.
NO_NEW_DATA = "no new data"


def resolve_table(name: str) -> Table:
    """Look up a business table, or fall back to the minimal definition a backup needs: name and audit columns."""
    return TABLES_BY_NAME.get(name) or Table(
        validate_table_name(name), None, AUDIT_COLUMNS
    )
