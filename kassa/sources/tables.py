"""Declared schemas of the bank, HR and access-control tables, and their readers.

Tables are read with an explicit schema so that a changed export fails loudly
instead of silently changing types, and so that Spark never has to infer a schema
from the files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    BooleanType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

MONEY = DecimalType(18, 2)
RATE = DecimalType(18, 8)


#: Field metadata that holds a column's default as SQL text.
DEFAULT = "default"


def _schema(*cols: tuple) -> StructType:
    """Columns as (name, type, nullable) and, where one is declared, the default as SQL text."""
    return StructType([StructField(n, t, nullable, {DEFAULT: default[0]} if default else None) for n, t, nullable, *default in cols])


SCHEMAS: dict[str, StructType] = {
    "bank_customers": _schema(
        ("customer_id", LongType(), False),
        ("iin", StringType(), False),
        ("full_name", StringType(), False),
        ("phone", StringType(), True),
        ("email", StringType(), True),
        ("status", StringType(), False),
        ("created_at", TimestampType(), True),
        ("daily_limit_kzt", MONEY, True, "1000000.00"),
    ),
    "bank_accounts": _schema(
        ("account_id", LongType(), False),
        ("customer_id", LongType(), False),
        ("account_number", StringType(), False),
        ("currency", StringType(), False),
        ("balance", MONEY, False, "0"),
        ("is_active", BooleanType(), False, "true"),
        ("opened_at", TimestampType(), True, "current_timestamp()"),
        ("closed_at", TimestampType(), True),
    ),
    "fx_rates": _schema(
        ("rate_id", IntegerType(), False),
        ("from_currency", StringType(), False),
        ("to_currency", StringType(), False),
        ("rate", RATE, False),
        ("valid_from", TimestampType(), False),
        ("valid_to", TimestampType(), True),
    ),
    "bank_transactions": _schema(
        ("transaction_id", LongType(), False),
        ("from_account_id", LongType(), True),
        ("to_account_id", LongType(), True),
        ("amount", MONEY, False),
        ("currency", StringType(), False),
        ("exchange_rate", RATE, True),
        ("amount_kzt", MONEY, True),
        ("type", StringType(), False),
        ("status", StringType(), False),
        ("created_at", TimestampType(), True),
        ("completed_at", TimestampType(), True),
        ("description", StringType(), True),
    ),
    "audit_log": _schema(
        ("log_id", LongType(), False),
        ("table_name", StringType(), False),
        ("record_id", StringType(), True),
        ("action", StringType(), False),
        ("old_values", StringType(), True),
        ("new_values", StringType(), True),
        ("changed_by", StringType(), True),
        ("changed_at", TimestampType(), False),
        ("ip_address", StringType(), True),
    ),
    "transfer_requests": _schema(
        ("seq", LongType(), False),
        ("from_account_number", StringType(), False),
        ("to_account_number", StringType(), False),
        ("amount", MONEY, True),
        ("currency", StringType(), True),
        ("description", StringType(), True),
        ("initiator", StringType(), True),
        ("ip", StringType(), True),
        ("requested_at", TimestampType(), False),
    ),
    "payroll_batches": _schema(
        ("batch_id", LongType(), False),
        ("company_account_number", StringType(), False),
        ("payments", StringType(), False),
        ("submitted_at", TimestampType(), False),
    ),
    "departments": _schema(
        ("dept_id", IntegerType(), False),
        ("dept_name", StringType(), False),
        ("location", StringType(), True),
        ("budget", DecimalType(12, 2), True),
    ),
    "employees": _schema(
        ("emp_id", LongType(), False),
        ("first_name", StringType(), False),
        ("last_name", StringType(), False),
        ("email", StringType(), True),
        ("dept_id", LongType(), True),
        ("salary", DecimalType(10, 2), True),
        ("hire_date", DateType(), True),
        ("manager_id", LongType(), True),
        ("status", StringType(), True),
    ),
    "projects": _schema(
        ("project_id", LongType(), False),
        ("project_name", StringType(), False),
        ("dept_id", LongType(), True),
        ("budget", DecimalType(12, 2), True),
        ("start_date", DateType(), False),
        ("end_date", DateType(), True),
        ("status", StringType(), False),
    ),
    "assignments": _schema(
        ("assignment_id", LongType(), False),
        ("employee_id", LongType(), False),
        ("project_id", LongType(), False),
        ("hours_worked", DecimalType(5, 1), True),
        ("assignment_date", DateType(), False),
    ),
    "access_log": _schema(
        ("event_id", LongType(), False),
        ("event_at", TimestampType(), False),
        ("action", StringType(), False),
        ("principal", StringType(), False),
        ("privilege", StringType(), True),
        ("object_name", StringType(), False),
        ("object_type", StringType(), False),
        ("granted_by", StringType(), False),
    ),
}

BANK_TABLES = ("bank_customers", "bank_accounts", "fx_rates", "bank_transactions", "audit_log")
LEDGER_COLUMNS = [f.name for f in SCHEMAS["bank_transactions"].fields]


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table under its declared schema (columns kept nullable, as Parquet reads them)."""
    schema = StructType([StructField(f.name, f.dataType, True, f.metadata) for f in SCHEMAS[name].fields])
    return spark.read.schema(schema).parquet(table_path(data_dir, name))


class Tables:
    """Lazy accessor: ``Tables(spark, data_dir).employees`` reads that table on first use; overrides win."""

    def __init__(self, spark: SparkSession, data_dir: str, overrides: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.data_dir = data_dir
        self._cache: dict[str, DataFrame] = dict(overrides or {})

    def replaced(self, **tables: DataFrame) -> "Tables":
        """The same tables with some replaced, e.g. by the outputs of an earlier step."""
        return Tables(self.spark, self.data_dir, {**self._cache, **tables})

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.data_dir, name)
        return self._cache[name]


def empty_like(df: DataFrame) -> DataFrame:
    """Same columns and types, no rows (no defaults or rules carried over)."""
    return df.limit(0)
