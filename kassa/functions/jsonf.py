"""JSON helpers for audit row images.

Spark's JSON readers re-print numbers (``1.50`` becomes ``1.5``, large values
switch to exponent notation), but postings must keep each number as written in
the source. ``object_entries`` therefore parses with the standard library, which
can keep number tokens verbatim, inside an Arrow-batched pandas UDF: one call per
batch of rows, run on the executors.
"""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

ENTRY_TYPE = ArrayType(
    StructType(
        [
            StructField("key", StringType()),
            StructField("value_type", StringType()),
            StructField("value_text", StringType()),
            StructField("value_json", StringType()),
        ]
    )
)


class _Number(str):
    """A JSON number token kept exactly as written."""


def _dump(v) -> str:
    if isinstance(v, _Number):
        return str(v)
    if isinstance(v, dict):
        return "{" + ",".join(json.dumps(k, ensure_ascii=False) + ":" + _dump(x) for k, x in v.items()) + "}"
    if isinstance(v, list):
        return "[" + ",".join(_dump(x) for x in v) + "]"
    return json.dumps(v, ensure_ascii=False)


def _kind(v) -> str:
    if v is None:
        return "null"
    if isinstance(v, bool):
        return "boolean"
    if isinstance(v, _Number):
        return "number"
    if isinstance(v, str):
        return "string"
    return "object" if isinstance(v, dict) else "array"


def _text(v) -> str | None:
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, (str, _Number)):
        return str(v)
    return None


def entries_of(doc: str | None) -> list[dict] | None:
    """Top-level (key, type, text, json) of a JSON object; None when not an object or unparsable."""
    if doc is None:
        return None
    try:
        parsed = json.loads(doc, parse_float=_Number, parse_int=_Number, parse_constant=_Number)
    except ValueError:
        return None
    if not isinstance(parsed, dict):
        return None
    return [{"key": k, "value_type": _kind(v), "value_text": _text(v), "value_json": _dump(v)} for k, v in parsed.items()]


@F.pandas_udf(ENTRY_TYPE)
def _object_entries(docs: pd.Series) -> pd.Series:
    return docs.map(entries_of)


def object_entries(doc: Column) -> Column:
    """array<struct<key, value_type, value_text, value_json>> of a JSON object text; NULL when not an object."""
    return _object_entries(doc)


def string_field(doc: Column, field: str) -> Column:
    """The text of a top-level field when it is a JSON string; NULL for other types, absent fields or bad JSON."""
    v = F.try_parse_json(doc)
    got = F.try_variant_get(v, f"$.{field}", "string")
    is_string = F.schema_of_variant(F.variant_get(v, f"$.{field}", "variant")) == F.lit("STRING")
    return F.when(is_string, got)


#: Variant types of a JSON number.
NUMERIC_VARIANT = r"^(TINYINT|SMALLINT|INT|BIGINT|DECIMAL|FLOAT|DOUBLE)"


def number_field(doc: Column, field: str) -> Column:
    """A top-level field as decimal(38,16) when it is a JSON number; NULL for other types, absent fields or bad JSON."""
    v = F.variant_get(F.try_parse_json(doc), f"$.{field}", "variant")
    return F.when(F.schema_of_variant(v).rlike(NUMERIC_VARIANT), F.try_variant_get(v, "$", "decimal(38,16)"))


def row_json(*fields: Column | str) -> Column:
    """A JSON object of these columns, NULLs kept and times with all their microseconds."""
    return F.to_json(F.struct(*fields), {"ignoreNullFields": "false", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"})
