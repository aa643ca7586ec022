"""Column expressions over raw JSON text and timestamps.

Raw article lines are parsed once into a VARIANT with ``try_parse_json`` so
that JSON types stay visible: ``from_json`` would turn the number 3 into the
string "3" and hide exactly what validation must reject. A malformed line
becomes a null variant, never an error.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# The shape of a date and time with whole seconds; its calendar check follows.
# Java's \d is ASCII-only, and \z, unlike $, matches before no final line break.
CLOCK_SHAPE = r"^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d"
# Z, or an offset of up to 14 hours and 59 minutes.
ZONE_SHAPE = r"(Z|[+-](0\d|1[0-4]):[0-5]\d)\z"
# Follows a line when it is parsed, to show that the line ended with its value.
END_MARK = "end of line"
WALL_CLOCK_FORMAT = "yyyy-MM-dd'T'HH:mm:ss"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_variant(line: Column | str) -> Column:
    """The JSON text as a VARIANT; null for bad or empty JSON. Of a repeated key
    the last value counts; Spark has a session setting for that, which is turned on.

    The parser stops after the first value. Put into an array with a mark
    behind it, text after the value shows: it breaks the array or moves the mark."""
    SparkSession.active().conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    pair = F.try_parse_json(F.concat(F.lit("["), _col(line), F.lit(f',"{END_MARK}"]')))
    whole = (F.try_variant_get(pair, "$[1]", "string") == END_MARK) & F.try_variant_get(pair, "$[2]", "variant").isNull()
    return F.when(whole, F.try_variant_get(pair, "$[0]", "variant"))


def variant_type(v: Column, path: str) -> Column:
    """Type name of the value at ``path`` (e.g. 'STRING', 'BIGINT',
    'ARRAY<STRING>'); null when the path is missing."""
    return F.schema_of_variant(F.try_variant_get(v, path, "variant"))


def is_object(v: Column) -> Column:
    return F.coalesce(F.schema_of_variant(v).startswith("OBJECT<"), F.lit(False))


def json_string(v: Column, path: str) -> Column:
    """The value at ``path`` when it is a JSON string, else null."""
    return F.when(variant_type(v, path) == "STRING", F.try_variant_get(v, path, "string"))


def json_integer(v: Column, path: str) -> Column:
    """The value at ``path`` when it is a JSON integer (not a boolean, not
    3.0, not text), else null."""
    return F.when(variant_type(v, path) == "BIGINT", F.try_variant_get(v, path, "bigint"))


def json_string_array(v: Column, path: str) -> Column:
    """The value at ``path`` when it is an array of strings (empty allowed,
    no null element), else null."""
    t = variant_type(v, path)
    arr = F.try_variant_get(v, path, "array<string>")
    # [] and [null] both have element type VOID; the null check tells them apart.
    ok = ((t == "ARRAY<VOID>") | (t == "ARRAY<STRING>")) & ~F.exists(arr, lambda x: x.isNull())
    return F.when(ok, arr)


def json_text(v: Column, path: str) -> Column:
    """The scalar at ``path`` as text: strings as they are, numbers and
    booleans printed; null for null, objects, arrays and missing keys."""
    t = variant_type(v, path)
    scalar = ~(t.startswith("OBJECT") | t.startswith("ARRAY") | (t == "VOID"))
    return F.when(scalar, F.try_variant_get(v, path, "string"))


def _utc_instant(text: Column, fmt: str) -> Column:
    """Parse ``text`` in ``fmt`` as a UTC instant whatever the session zone;
    null when the text does not match or names no real date."""
    return F.try_to_timestamp(F.concat(text, F.lit("Z")), F.lit(fmt + "X"))


def is_article_time(s: Column) -> Column:
    """True when ``s`` is YYYY-MM-DDThh:mm:ss plus a zone and names a real
    calendar date."""
    return s.rlike(CLOCK_SHAPE + ZONE_SHAPE) & _utc_instant(
        F.substring(s, 1, 19), WALL_CLOCK_FORMAT
    ).isNotNull()


def wall_clock(s: Column | str) -> Column:
    """The date and time written before any offset, as TIMESTAMP_NTZ, without
    converting between zones; null when unparseable."""
    head = F.substring(_col(s), 1, 19)
    ok = head.rlike(CLOCK_SHAPE + r"\z") & _utc_instant(
        head, WALL_CLOCK_FORMAT
    ).isNotNull()
    return F.when(ok, F.to_timestamp_ntz(head, F.lit(WALL_CLOCK_FORMAT)))


def feed_instant(s: Column | str) -> Column:
    """Feed publication time: the first 'T' becomes a space, '.000' is
    appended and the text is read as 'yyyy-MM-dd HH:mm:ss.SSS' in UTC.
    Offsets or fractions make it null."""
    text = F.concat(F.regexp_replace(_col(s), "^([^T]*)T", "$1 "), F.lit(".000"))
    return _utc_instant(text, "yyyy-MM-dd HH:mm:ss.SSS")


def arrival_time() -> Column:
    """Processing time: the start of the current micro-batch (or query)."""
    return F.current_timestamp()


def iso_weekday(d: Column | str) -> Column:
    """ISO weekday, Monday = 1 ... Sunday = 7."""
    return F.weekday(_col(d)) + 1
