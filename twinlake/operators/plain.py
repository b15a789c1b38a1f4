"""Typing and decoding of parsed JSON documents in Python, by the rules of ``twinlake.functions.json``.

For places where documents are in Python anyway: the live source and the writer of typed tables.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from datetime import datetime, timedelta, timezone

from pyspark.sql import types as T

from twinlake.functions.json import ISO_DATETIME
from twinlake.operators.decode import field_key

TYPES = {"double": T.DoubleType(), "boolean": T.BooleanType(), "timestamp": T.TimestampType(), "string": T.StringType()}
_DATETIME = re.compile(ISO_DATETIME.replace(r"\z", r"\Z"), re.ASCII)


def timestamp(text: str) -> datetime | None:
    """The instant of an ISO-8601 date-time; None when it is not one."""
    m = _DATETIME.match(text.upper())
    if not m:
        return None
    minutes, seconds, zone = m[1], m[2] or ":00", m[3] or "Z"
    offset = timedelta(0) if zone == "Z" else timedelta(hours=int(zone[1:3]), minutes=int(zone[4:]))
    if offset > timedelta(hours=18) or zone[4:] > "59" or minutes[11:13] == "24":
        return None
    try:
        local = datetime.fromisoformat(minutes + seconds[:10]).replace(tzinfo=timezone.utc)
        return local + offset if zone[0] == "-" else local - offset
    except (ValueError, OverflowError):
        return None


def kind(value) -> str:
    """Inference kind of a parsed JSON value."""
    if isinstance(value, bool):
        return "boolean"
    if isinstance(value, str):
        return "string" if timestamp(value) is None else "timestamp"
    return {dict: "struct", list: "array", type(None): "null"}.get(type(value), "double")


def _fields(objects: list[dict]) -> list[T.StructField]:
    seen: dict[str, dict[str, list]] = {}
    for o in objects:
        for key, value in o.items():
            if (k := kind(value)) != "array":
                seen.setdefault(key, {}).setdefault(k, []).append(value)
    fields = []
    for key, kinds in seen.items():
        nulls = kinds.pop("null", None)
        for n, (k, values) in enumerate((kinds or {"string": nulls}).items()):
            inner = T.StructType(_fields(values)) if k == "struct" else TYPES[k]
            if k != "struct" or inner.fields:
                fields.append(T.StructField(f"{key}__{n}" if n else key, inner, True, {"source_key": key}))
    return fields


def infer(docs: Iterable) -> T.StructType:
    """One schema for all documents, in their order.

    The first kind of value under a key gets the key as its column's name, later kinds ``key__1``
    and so on. Objects under one key are taken together. Nulls and arrays count for nothing, but a
    key that has only nulls becomes a string. Documents that are not objects are skipped.
    """
    return T.StructType(_fields([d for d in docs if isinstance(d, dict)]))


def columns(schema: T.StructType) -> list[tuple]:
    """(name, key, type) per column; the type is a list again for a struct, else its Spark name."""
    return [(f.name, field_key(f), columns(f.dataType) if isinstance(f.dataType, T.StructType) else f.dataType.simpleString()) for f in schema.fields]


def _decode(value, column_type):
    if isinstance(column_type, list):
        return decode(column_type, value) if isinstance(value, dict) else None
    if column_type == "double":
        return float(value) if kind(value) == "double" and abs(value) <= 1.7976931348623157e308 else None
    if column_type == "boolean":
        return value if isinstance(value, bool) else None
    if not isinstance(value, str):
        return None
    # Half of a surrogate pair is no character; it becomes a question mark, as in Java.
    return timestamp(value) if column_type == "timestamp" else value.encode("utf-8", "replace").decode("utf-8")


def decode(cols: list[tuple], doc) -> dict:
    """Column values of a document; None where a value is missing or doesn't fit the column's type."""
    doc = doc if isinstance(doc, dict) else {}
    return {name: _decode(doc.get(key), t) for name, key, t in cols}


def decode_tuple(cols: list[tuple], doc) -> tuple:
    """As ``decode``, with the values in the order of the columns, as Spark takes rows."""
    row = decode(cols, doc)
    return tuple(_as_tuple(t, v) for (_, _, t), v in zip(cols, row.values()))


def _as_tuple(t, value):
    return tuple(_as_tuple(u, v) for (_, _, u), v in zip(t, value.values())) if isinstance(t, list) and value is not None else value
