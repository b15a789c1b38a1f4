"""Column expressions for typing and decoding JSON values held as Spark variants.

Every function here returns a ``Column`` built from native Spark SQL expressions, so the
work runs inside whole-stage code generation on the executors; nothing is evaluated in Python.

Value kinds follow the inference rules of the twin reader:

* number (integer or fraction, any size) -> ``double``
* ``true`` / ``false`` -> ``boolean``
* a string that is an ISO-8601 date-time -> ``timestamp``
* any other string -> ``string``
* object -> ``struct``; ``null`` -> ``null``; array -> ``array``
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO-8601 date-time accepted by the reader, matched against the upper-cased text:
# group 1 date and minutes, group 2 optional seconds with 1-9 fraction digits,
# group 3 optional Z or +hh:mm/-hh:mm, optionally followed by a [zone] name.
ISO_DATETIME = (
    r"^(\d{4}-\d{2}-\d{2}T\d{2}:\d{2})(:\d{2}(?:\.\d{1,9})?)?"
    r"(?:(Z|[+-]\d{2}:\d{2})(?:\[[^\]]+\])?)?\z"
)

KINDS = ("double", "boolean", "timestamp", "string", "struct", "null", "array")


def col_(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse(text) -> Column:
    """Parse JSON text to a variant; NULL when the text is not valid JSON or repeats a key.

    The variant parser stops after one complete value, so the text is parsed as the first of two
    array elements, the second being a hash of the text: anything behind the value displaces it.
    The pair is bound to a lambda variable, so the text is parsed once for both uses.
    """
    t = col_(text)
    mark = F.xxhash64(t)
    pair = F.try_parse_json(F.concat(F.lit("["), t, F.lit(","), mark.cast("string"), F.lit("]")))
    return once(as_array(pair), lambda p: F.when(F.get(p, F.lit(1)).try_cast("bigint") == mark, F.get(p, F.lit(0))))


def once(value, use) -> Column:
    """``use(value)`` with ``value`` computed once per row, however often ``use`` refers to it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def json_problem(text, parsed=None) -> Column:
    """Why a JSON text cannot be used: NULL when fine, else ``unparseable`` or ``duplicate_key``.

    The variant parser rejects both malformed text and repeated keys; a parser that takes the
    last of repeated keys is only consulted for the rejected rows, to tell the two apart.
    ``parsed`` is the parsed text, where the caller has it.
    """
    t = col_(text)
    wrapped = F.concat(F.lit('{"v":'), t, F.lit("}"))
    well_formed = F.from_json(wrapped, "v string", {"allowSingleQuotes": "false"})["v"].isNotNull()
    return (
        F.when(t.isNull(), F.lit("unparseable"))
        .when((parse(t) if parsed is None else parsed).isNotNull(), F.lit(None).cast("string"))
        .when(t.rlike(r"^\s*[\[{]") & F.try_parse_json(t).isNull() & well_formed, F.lit("duplicate_key"))
        .otherwise(F.lit("unparseable"))
    )


def variant_type(v) -> Column:
    """Spark's name for the JSON type of a variant (``BIGINT``, ``STRING``, ``OBJECT<...>`` ...)."""
    return F.schema_of_variant(col_(v))


def as_map(v) -> Column:
    """The object as ``map<string, variant>``; NULL for anything that is not an object."""
    return _try_cast(col_(v), "map<string,variant>")


def as_array(v) -> Column:
    """The array as ``array<variant>``; NULL for anything that is not an array."""
    return _try_cast(col_(v), "array<variant>")


def _try_cast(c: Column, type_str: str) -> Column:
    return c.try_cast(type_str)


def is_object(v) -> Column:
    return as_map(v).isNotNull()


def is_array(v) -> Column:
    return as_array(v).isNotNull()


def _scalar_type(v) -> Column:
    # Objects and arrays are recognised by a cast, so the costly schema string is
    # only built for scalars.
    return F.when(is_object(v) | is_array(v), F.lit(None)).otherwise(variant_type(v))


def _false_if_null(c: Column) -> Column:
    return F.coalesce(c, F.lit(False))


def is_number(v) -> Column:
    t = _scalar_type(v)
    return _false_if_null(t.isin("BIGINT", "DOUBLE", "FLOAT", "INT", "SMALLINT", "TINYINT") | t.startswith("DECIMAL"))


def is_boolean(v) -> Column:
    return _false_if_null(_scalar_type(v) == F.lit("BOOLEAN"))


def is_string(v) -> Column:
    return _false_if_null(_scalar_type(v) == F.lit("STRING"))


def is_json_null(v) -> Column:
    return _false_if_null(_scalar_type(v) == F.lit("VOID"))


def iso_timestamp(s) -> Column:
    """Parse an ISO-8601 date-time string to a UTC instant; NULL when it is not one.

    No offset means UTC, an offset is subtracted, a ``[zone]`` suffix is ignored, and
    fractions beyond microseconds truncate. The session time zone plays no part, since
    the text handed to the cast always carries an explicit offset.
    """
    u = F.upper(col_(s))
    base = F.regexp_extract(u, ISO_DATETIME, 1)
    secs = F.regexp_extract(u, ISO_DATETIME, 2)
    zone = F.regexp_extract(u, ISO_DATETIME, 3)
    text = F.concat(
        base,
        F.when(secs == "", F.lit(":00")).otherwise(secs),
        F.when(zone == "", F.lit("Z")).otherwise(zone),
    )
    return F.when(u.rlike(ISO_DATETIME), text.try_cast("timestamp"))


def kind(v) -> Column:
    """Inference kind of a variant value (see module docstring); NULL for a SQL NULL."""
    c = col_(v)
    t = _scalar_type(c)
    return (
        F.when(c.isNull(), F.lit(None).cast("string"))
        .when(is_object(c), F.lit("struct"))
        .when(is_array(c), F.lit("array"))
        .when(t == "VOID", F.lit("null"))
        .when(t == "BOOLEAN", F.lit("boolean"))
        .when(t == "STRING", F.when(iso_timestamp(c.cast("string")).isNotNull(), F.lit("timestamp")).otherwise(F.lit("string")))
        .otherwise(F.lit("double"))
    )


def get_key(v, key: str) -> Column:
    """The value under an exact, case-sensitive key of an object; NULL when absent or not an object."""
    c = col_(v)
    if "'" not in key:
        return F.try_variant_get(c, "$['" + key + "']", "variant") if _plain(key) else as_map(c)[key]
    if '"' not in key:
        return F.try_variant_get(c, '$["' + key + '"]', "variant") if _plain(key) else as_map(c)[key]
    return as_map(c)[key]


def _plain(key: str) -> bool:
    return "\\" not in key and "]" not in key and "[" not in key


def get_path(v, path) -> Column:
    """Follow a list of exact keys through nested objects."""
    c = col_(v)
    for k in path:
        c = get_key(c, k)
    return c


def to_double(v) -> Column:
    """JSON numbers only, widened to double; strings, booleans and the rest give NULL."""
    c = col_(v)
    return F.when(is_number(c), c.try_cast("double"))


def to_boolean(v) -> Column:
    c = col_(v)
    return F.when(is_boolean(c), c.try_cast("boolean"))


def to_string(v) -> Column:
    """JSON strings only, exactly as written after unescaping."""
    c = col_(v)
    return F.when(is_string(c), c.try_cast("string"))


def to_timestamp(v) -> Column:
    c = col_(v)
    return F.when(is_string(c), iso_timestamp(c.try_cast("string")))


def to_json(v) -> Column:
    """Compact JSON text of a variant value."""
    return F.to_json(col_(v))


def utc_date(ts) -> Column:
    """UTC calendar date of a timestamp, independent of the session time zone."""
    micros = F.unix_micros(col_(ts))
    return F.date_from_unix_date(F.floor(micros / F.lit(86_400_000_000)).cast("int"))


def utc_iso(ts) -> Column:
    """Render a timestamp as ``yyyy-MM-ddTHH:mm:ss.ffffffZ`` in UTC, whatever the session zone."""
    micros = F.unix_micros(col_(ts))
    day_us = F.lit(86_400_000_000)
    of_day = F.pmod(micros, day_us)
    date = F.date_from_unix_date(F.floor(micros / day_us).cast("int")).cast("string")
    hh = F.lpad((of_day / F.lit(3_600_000_000)).cast("long").cast("string"), 2, "0")
    mi = F.lpad(F.pmod((of_day / F.lit(60_000_000)).cast("long"), F.lit(60)).cast("string"), 2, "0")
    ss = F.lpad(F.pmod((of_day / F.lit(1_000_000)).cast("long"), F.lit(60)).cast("string"), 2, "0")
    frac = F.lpad(F.pmod(of_day, F.lit(1_000_000)).cast("string"), 6, "0")
    return F.when(micros.isNotNull(), F.concat(date, F.lit("T"), hh, F.lit(":"), mi, F.lit(":"), ss, F.lit("."), frac, F.lit("Z")))


def pointer_segments(pointer) -> Column:
    """Split a JSON Pointer (``/a/b~1c``) into unescaped keys; ``""`` is the whole document."""
    p = col_(pointer)
    segs = F.split(F.substring(p, 2, 1 << 30), "/", -1)
    unescaped = F.transform(segs, lambda s: F.replace(F.replace(s, F.lit("~1"), F.lit("/")), F.lit("~0"), F.lit("~")))
    return F.when(p == "", F.array().cast("array<string>")).when(p.startswith("/"), unescaped)


def pointer_escape(key) -> Column:
    """Escape one key for a JSON Pointer: ``~`` as ``~0`` and ``/`` as ``~1``."""
    return F.replace(F.replace(col_(key), F.lit("~"), F.lit("~0")), F.lit("/"), F.lit("~1"))


def follow_pointer(v, segments) -> Column:
    """Value at a list of pointer segments, stepping into objects by key and arrays by index."""
    def step(acc, seg):
        by_key = as_map(acc)[seg]
        idx = F.when(seg.rlike(r"^(0|[1-9][0-9]*)$"), seg.try_cast("int"))
        by_index = F.get(as_array(acc), idx)
        return F.coalesce(by_key, by_index)

    return F.aggregate(col_(segments), col_(v), step)


def type_name(v) -> Column:
    """Spark's name for the JSON type of a variant, without the types of what it holds."""
    return F.regexp_extract(F.schema_of_variant(col_(v)), r"^[A-Z]+", 0)


def with_kind(df, value: str = "value", out: str = "kind", type_of: str | None = None):
    """Add the inference kind of a variant column, computing Spark's type name once per row.

    The type name is staged in its own column, so the optimizer keeps one evaluation of it
    instead of repeating it in every branch of the classification. A filter on the kind would
    still repeat it; where ``type_of`` names a column that an explode made, it does not.
    """
    staged = df.withColumn("_vt", type_name(value) if type_of is None else F.col(type_of))
    t = F.col("_vt")
    k = (
        F.when(F.col(value).isNull(), F.lit(None).cast("string"))
        .when(t == "OBJECT", F.lit("struct"))
        .when(t == "ARRAY", F.lit("array"))
        .when(t == "VOID", F.lit("null"))
        .when(t == "BOOLEAN", F.lit("boolean"))
        .when(
            t == "STRING",
            F.when(iso_timestamp(F.col(value).try_cast("string")).isNotNull(), F.lit("timestamp")).otherwise(F.lit("string")),
        )
        .otherwise(F.lit("double"))
    )
    return staged.withColumn(out, k).drop("_vt", *([type_of] if type_of else []))
