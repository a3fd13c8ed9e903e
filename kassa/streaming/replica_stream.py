"""A copy of the accounts table kept current from the audit log, read as a stream.

Every micro-batch stores the last change it holds for each account. Which change counts is decided by
the time and number it was logged under, not by its arrival, so a change may come however late. The copy is
the opening table with the last change of each account applied.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from kassa.operators.views import MaterializedView
from kassa.session import lasting_location
from kassa.sources.tables import SCHEMAS, Tables
from kassa.streaming.batches import CommittedBatches
from kassa.streaming.ledger_stream import export_glob

AUDIT_SCHEMA = StructType([StructField(f.name, f.dataType, True) for f in SCHEMAS["audit_log"].fields])
CHANGE_SCHEMA = StructType(
    [
        StructField("account_id", LongType()),
        StructField("changed_at", TimestampType()),
        StructField("log_id", LongType()),
        StructField("action", StringType()),
        StructField("new_values", StringType()),
    ]
)


def account_changes(audit: DataFrame) -> DataFrame:
    """Deletions, and insertions and updates with a JSON object as the new row, of accounts named by their number."""
    is_object = F.schema_of_variant(F.try_parse_json("new_values")).startswith("OBJECT")
    counts = (F.col("action") == "DELETE") | (F.col("action").isin("INSERT", "UPDATE") & is_object)
    rows = audit.filter((F.col("table_name") == "accounts") & F.col("record_id").rlike("^[0-9]+$") & counts)
    return rows.withColumn("account_id", F.col("record_id").try_cast("long")).filter("account_id IS NOT NULL").select(*CHANGE_SCHEMA.names)


def last_changes(changes: DataFrame) -> DataFrame:
    """The last change of each account by time, then number."""
    last = F.max_by(F.struct(*CHANGE_SCHEMA.names[1:]), F.struct("changed_at", "log_id"))
    return changes.groupBy("account_id").agg(last.alias("last")).select("account_id", "last.*")


def apply_changes(accounts: DataFrame, changes: DataFrame) -> DataFrame:
    """``accounts`` after each account's last change; fields that a change doesn't name keep their value."""
    row = F.try_parse_json("new_values")

    def value(name: str, kind) -> Column:
        field = F.try_variant_get(row, f"$.{name}", "variant")
        text = F.try_variant_get(row, f"$.{name}", "string")
        return F.when(field.isNull(), F.col(name)).otherwise(text.try_cast(kind)).alias(name)

    joined = accounts.join(changes, "account_id", "full").filter("action IS NULL OR action <> 'DELETE'")
    return joined.select("account_id", *[value(f.name, f.dataType) for f in accounts.schema.fields if f.name != "account_id"])


def replica_stream(spark: SparkSession, source_path: str, accounts: DataFrame, root: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read what is new in the audit log and return the copy as it is now."""
    root = root or lasting_location(spark, "accounts-replica", source_path)
    store = CommittedBatches(spark, f"{root}/store")

    def process(batch: DataFrame, batch_id: int) -> None:
        tag = store.new_tag(batch_id)
        store.write("changes", last_changes(account_changes(batch)), tag)
        store.commit(batch_id, tag)

    reader = spark.readStream.schema(AUDIT_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    writer = reader.parquet(source_path).writeStream.foreachBatch(process).option("checkpointLocation", f"{root}/checkpoint")
    writer.trigger(availableNow=True).start().awaitTermination()
    return apply_changes(accounts, last_changes(store.read("changes", CHANGE_SCHEMA)))


def accounts_replica_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bring the copy of the accounts up to date and store it under a name that later sessions read."""
    t = Tables(spark, data_dir)
    copy = MaterializedView(spark, "accounts-replica", lambda: replica_stream(spark, export_glob(data_dir, "audit_log"), t.bank_accounts))
    copy.refresh()
    return copy.read()


ACCOUNTS_REPLICA_SQL = """
WITH c AS (
  SELECT CAST(record_id AS BIGINT) AS id, action, CAST(new_values AS JSON) AS v,
    ROW_NUMBER() OVER (PARTITION BY CAST(record_id AS BIGINT) ORDER BY changed_at DESC, log_id DESC) AS n
  FROM audit_log
  WHERE table_name = 'accounts' AND regexp_full_match(record_id, '[0-9]+')
    AND (action = 'DELETE' OR action IN ('INSERT', 'UPDATE') AND json_valid(new_values) AND json_type(new_values) = 'OBJECT'))
SELECT COALESCE(account_id, id) AS account_id,
  CASE WHEN json_exists(v, '$.customer_id') THEN CAST(v ->> '$.customer_id' AS BIGINT) ELSE customer_id END AS customer_id,
  CASE WHEN json_exists(v, '$.account_number') THEN v ->> '$.account_number' ELSE account_number END AS account_number,
  CASE WHEN json_exists(v, '$.currency') THEN v ->> '$.currency' ELSE currency END AS currency,
  CASE WHEN json_exists(v, '$.balance') THEN CAST(v ->> '$.balance' AS DECIMAL(18,2)) ELSE balance END AS balance,
  CASE WHEN json_exists(v, '$.is_active') THEN CAST(v ->> '$.is_active' AS BOOLEAN) ELSE is_active END AS is_active,
  CASE WHEN json_exists(v, '$.opened_at') THEN CAST(v ->> '$.opened_at' AS TIMESTAMPTZ) ELSE opened_at END AS opened_at,
  CASE WHEN json_exists(v, '$.closed_at') THEN CAST(v ->> '$.closed_at' AS TIMESTAMPTZ) ELSE closed_at END AS closed_at
FROM bank_accounts FULL JOIN (SELECT * FROM c WHERE n = 1) ON id = account_id
WHERE action IS DISTINCT FROM 'DELETE'
"""
