"""Strict decoding of JSON variants to a Spark schema.

Keys are looked up exactly and case-sensitively; a column ``k__N`` reads key ``k``; a value
of the wrong JSON kind becomes NULL rather than being coerced, and the row is always kept.
A non-object under a struct column gives a NULL struct, not a struct of NULLs. The result is
one ``select`` of native expressions, so decoding stays inside generated code.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from twinlake.functions import json as J

SUPPORTED = (T.StringType, T.DoubleType, T.BooleanType, T.TimestampType)
_SUFFIX = re.compile(r"__\d+$")


def source_key(column_name: str) -> str:
    """Key a column reads: its name without a trailing ``__<digits>``."""
    return _SUFFIX.sub("", column_name)


def field_key(field: T.StructField) -> str:
    """Key a field reads: ``source_key`` from its metadata if set, else its name without a ``__<n>`` suffix."""
    return (field.metadata or {}).get("source_key") or source_key(field.name)


def decode_value(v, data_type: T.DataType) -> Column:
    """Decode one variant to ``data_type`` by the strict rules above."""
    c = J.col_(v)
    if isinstance(data_type, T.StructType):
        fields = [decode_value(J.get_key(c, field_key(f)), f.dataType).alias(f.name) for f in data_type.fields]
        return F.when(J.is_object(c), F.struct(*fields))
    if isinstance(data_type, T.StringType):
        return J.to_string(c)
    if isinstance(data_type, T.DoubleType):
        return J.to_double(c)
    if isinstance(data_type, T.FloatType):
        return J.to_double(c).cast("float")
    if isinstance(data_type, T.BooleanType):
        return J.to_boolean(c)
    if isinstance(data_type, T.TimestampType):
        return J.to_timestamp(c)
    if isinstance(data_type, (T.LongType, T.IntegerType, T.ShortType, T.ByteType)):
        d = J.to_double(c)
        return F.when(d == F.floor(d), d.try_cast(data_type.simpleString()))
    return F.lit(None).cast(data_type)


def decode(df: DataFrame, schema: T.StructType, v: str = "v", keep=()) -> DataFrame:
    """Typed columns of ``schema`` from the variant column ``v``; ``keep`` columns pass through."""
    cols = [decode_value(J.get_key(v, field_key(f)), f.dataType).alias(f.name) for f in schema.fields]
    return df.select(*keep, *cols)


def parse_ddl(spark, ddl: str) -> T.StructType:
    """Parse a DDL column list such as ```$dtId` STRING, reading DOUBLE``."""
    from pyspark.sql.types import _parse_datatype_string

    dt = _parse_datatype_string(ddl)
    if not isinstance(dt, T.StructType):
        raise ValueError(f"not a column list: {ddl!r}")
    return dt


def is_supported(data_type: T.DataType) -> bool:
    if isinstance(data_type, T.StructType):
        return all(is_supported(f.dataType) for f in data_type.fields)
    return isinstance(data_type, SUPPORTED)


def check_supported(schema: T.StructType) -> None:
    """Reject declared types the reader cannot decode, before any data is read."""
    bad = [f"{f.name} {f.dataType.simpleString()}" for f in schema.fields if not is_supported(f.dataType)]
    if bad:
        raise ValueError("unsupported column types: " + ", ".join(bad))


def leaves(schema: T.StructType, prefix=(), source=()):
    """(source_path, column_path, type) for every leaf of a schema."""
    for f in schema.fields:
        cp, sp = (*prefix, f.name), (*source, source_key(f.name))
        if isinstance(f.dataType, T.StructType):
            yield from leaves(f.dataType, cp, sp)
        else:
            yield list(sp), list(cp), f.dataType


def ddl_leaves(spark, ddl: str):
    """Rows of (user_schema, source_path, column_path, spark_type, supported, top, declared_type)."""
    try:
        schema = parse_ddl(spark, ddl)
    except Exception:
        return [(ddl, None, None, None, False, None, None)]
    ok = is_supported(schema)
    rows = []
    for f in schema.fields:
        declared = f.dataType.simpleString().lower()
        sub = T.StructType([f])
        found = False
        for sp, cp, dt in leaves(sub):
            found = True
            rows.append((ddl, sp, cp, dt.simpleString() if ok else None, ok, f.name, declared))
        if not found:
            rows.append((ddl, None, None, None, ok, f.name, declared))
    return rows
