"""JSON column functions: message validation, typed parsing and encoding.

All of these are built-in Spark expressions, so they stay inside whole-stage code
generation and run on executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType, TimestampType

from audience_lake.schemas import ddl


# Spark's reader also takes these forms unless told otherwise.
STANDARD_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def utf8_text(value: Column) -> Column:
    """Binary message value as text, or NULL when it is NULL or not valid UTF-8."""
    text = value.cast("string")
    return F.when(F.is_valid_utf8(text), text)


def is_json_object(text: Column) -> Column:
    """True when ``text`` is exactly one JSON object, white space around it allowed. Never NULL.

    Spark's JSON readers stop after the first value and ignore what follows, so the
    text is parsed inside an array and inside an object: trailing content then either
    breaks one of the parses or adds an array element. The parse as an array reads every
    value in full and takes standard JSON only: no single quotes, raw control characters or NaN.
    """
    starts_as_object = text.rlike(r"^[ \t\n\r]*\{")
    as_array = F.from_json(F.concat(F.lit("["), text, F.lit("]")), "array<string>", STANDARD_JSON)
    as_member = F.json_object_keys(F.concat(F.lit('{"k":'), text, F.lit("}")))
    return F.coalesce(starts_as_object & (F.size(as_array) == 1) & as_member.isNotNull(), F.lit(False))


def json_string(v: Column) -> Column:
    """The text of a VARIANT holding a JSON string; NULL for any other JSON type."""
    return F.when(F.schema_of_variant(v) == F.lit("STRING"), F.variant_get(v, "$", "string"))


def json_number(v: Column, kind: str) -> Column:
    """A VARIANT holding a JSON number, cast to ``kind``; NULL for any other JSON type."""
    t = F.schema_of_variant(v)
    is_number = (t.isin("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT")
                 | t.startswith("DECIMAL"))
    return F.when(is_number, F.try_variant_get(v, "$", kind))


def finite(x: Column) -> Column:
    """NULL for NaN and infinities, which no JSON number produces."""
    return F.when(~F.isnan(x) & (F.abs(x) != F.lit(float("inf"))), x)


def parse_object(df: DataFrame, text: str, fields: list[tuple[str, str]],
                 whole_decimals: bool = False, prefix: str = "") -> DataFrame:
    """Add typed columns for top-level JSON fields of an object held in column ``text``.

    ``fields`` are (name, type) pairs with type ``string``, ``bigint`` or ``double``.
    Names are matched case-sensitively; other keys are ignored. A ``bigint`` field
    takes JSON integers only; with ``whole_decimals`` it also takes numbers with a
    zero fraction such as ``3.0``. A ``double`` field takes any JSON number. A value
    of the wrong JSON type nulls only its own field. Text that is not one JSON object
    gives NULL in every field. A boolean ``_is_object`` column is added as well.

    The parse runs in its own projection and the fields are taken from it in the next
    one: Spark does not merge projections that would repeat an expensive expression,
    so each message is parsed once, not once per field.
    """
    src = F.col(text)
    # Text fields are read as VARIANT in the same parse, so a value of another JSON type
    # (a number, say) can be told apart from a string and nulled.
    declared = [(n, "variant" if k == "string" else k) for n, k in fields]
    parsed_cols = [is_json_object(src).alias("_is_object"),
                   F.from_json(src, ddl(declared)).alias("_parsed")]
    longs = [name for name, kind in fields if kind == "bigint"]
    if whole_decimals and longs:
        parsed_cols.append(F.from_json(src, ddl([(n, "double") for n in longs])).alias("_as_double"))
    staged = df.select("*", *parsed_cols)
    out = []
    for name, kind in fields:
        value = F.col("_parsed")[name]
        if kind == "string":
            value = json_string(value)
        elif kind == "double":
            value = finite(value)
        elif kind == "bigint" and whole_decimals:
            d = finite(F.col("_as_double")[name])
            whole = F.when((d == F.floor(d)) & (F.abs(d) < F.lit(9.2e18)), d.cast("bigint"))
            value = F.coalesce(value, whole)
        out.append(F.when(F.col("_is_object"), value).alias(prefix + name))
    keep = [F.col(f"`{c}`") for c in df.columns]
    return staged.select(*keep, F.col("_is_object"), *out)


def iso_timestamp(ts: Column) -> Column:
    """UTC ``YYYY-MM-DDTHH:MM:SS.ffffff`` text without zone; the fraction is omitted when zero.

    This is the ISO form the producers write. It is built from the time since the epoch,
    so no session time zone, and no hour that its clocks skip or repeat, changes it.
    """
    micros = F.unix_micros(ts)
    seconds = F.floor(micros / F.lit(1_000_000).cast("decimal(20,0)")).cast("bigint")
    day = F.floor(seconds / F.lit(86_400).cast("decimal(20,0)")).cast("int")
    rest = F.pmod(seconds, F.lit(86_400))

    def two(c: Column) -> Column:
        return F.lpad(F.floor(c).cast("string"), 2, "0")

    text = F.concat(F.date_from_unix_date(day).cast("string"), F.lit("T"), two(rest / 3600), F.lit(":"),
                    two(rest % 3600 / 60), F.lit(":"), two(rest % 60))
    fraction = F.pmod(micros, F.lit(1_000_000))
    return F.when(fraction == 0, text).otherwise(
        F.concat(text, F.lit("."), F.lpad(fraction.cast("string"), 6, "0")))


def decimal_double(text: Column) -> Column:
    """Text in decimal or exponent notation as a finite double; NULL for any other text.

    A plain cast also reads ``1.5f``, ``12d``, ``0x1p3``, ``NaN`` and ``Infinity``.
    """
    number = text.rlike(r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$")
    return F.when(number, finite(text.try_cast("double")))


def iso_utc_to_timestamp(text: Column) -> Column:
    """Parse zone-less ISO text ``YYYY-MM-DDTHH:MM:SS[.f]`` as a UTC timestamp; NULL otherwise."""
    ok = text.rlike(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?$")
    return F.when(ok, F.try_to_timestamp(F.concat(text, F.lit("Z")),
                                         F.lit("yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX")))


def iso_date(text: Column) -> Column:
    """Parse ``YYYY-MM-DD`` text as a date; NULL otherwise."""
    ok = text.rlike(r"^\d{4}-\d{2}-\d{2}$")
    return F.when(ok, F.try_to_date(text, "yyyy-MM-dd"))


def strip_braces(obj_json: Column) -> Column:
    """JSON object (or array) text without its outer braces ('' for ``{}``)."""
    return obj_json.substr(F.lit(2), F.length(obj_json) - F.lit(2))


def json_quote(text: Column) -> Column:
    """``text`` as a quoted, escaped JSON string literal."""
    return strip_braces(F.to_json(F.array(text)))


def join_members(parts: list[Column]) -> Column:
    """One JSON object text from member lists such as ``"a":1,"b":"x"``; empty parts skipped."""
    arr = F.array(*parts)
    return F.concat(F.lit("{"), F.array_join(F.filter(arr, lambda p: p != F.lit("")), ","),
                    F.lit("}"))


def metric_number_json(text: Column) -> Column:
    """JSON number text for a metric written as text, or ``null``.

    Text containing '.' becomes a decimal number (a double, always written with a
    fraction or exponent); other text a whole number. Text that fails its parse gives
    ``null``. This is how the live producer types metric values.
    """
    as_double = decimal_double(text)
    as_long = text.try_cast("bigint")
    number = F.when(F.contains(text, F.lit(".")), as_double.cast("string")).otherwise(
        as_long.cast("string"))
    return F.coalesce(number, F.lit("null"))


def with_iso_timestamps(df: DataFrame) -> list[Column]:
    """All columns, with timestamps replaced by zone-less UTC ISO text (``iso_timestamp``)."""
    out = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, (TimestampType, TimestampNTZType)):
            c = iso_timestamp(c)
        out.append(c.alias(f.name))
    return out
