"""JSON payload decoding on Spark's VARIANT type, evaluated in the JVM.

A payload is parsed once into a VARIANT. Members are read from it by name, and
their JSON type (string, number, boolean, null, object, array) is kept, which a
plain ``from_json`` into strings loses. A member repeated in the text takes its
last occurrence.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# A decimal number written as text, as older firmware sends quoted metrics.
DECIMAL_TEXT = r"^-?[0-9]+(\.[0-9]+)?([eE][-+]?[0-9]+)?$"


def allow_last_duplicate(spark: SparkSession | None = None) -> None:
    """Let the JSON parser keep the last of repeated member names instead of failing."""
    spark = spark or SparkSession.getActiveSession()
    if spark is not None:
        spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def parse_object(payload: Column) -> Column:
    """VARIANT of the payload when it is exactly one JSON object (white space around allowed).

    Truncated text, empty text, arrays, scalars, the text ``null``, bare
    ``NaN`` and anything after the object give NULL.

    Spark's parser ignores text after a complete value, so the payload is parsed
    as a member of another object, where such text is an error. Text that goes on
    with further members or closes the outer object is an error in an array; only
    payloads with several closing braces need that second look.
    """
    allow_last_duplicate()
    parsed = F.try_variant_get(F.try_parse_json(F.concat(F.lit('{"p":'), payload, F.lit("}"))), "$.p", "variant")
    one_value = F.try_parse_json(F.concat(F.lit("["), payload, F.lit("]"))).isNotNull()
    return F.when(payload.rlike(r"^\s*\{") & (~payload.rlike(r"\}\s*[,}]") | one_value), parsed)


def member(obj: Column, name: str) -> Column:
    """The member ``name`` (case-sensitive) of an object VARIANT; NULL when absent."""
    return F.try_variant_get(obj, f'$["{name}"]', "variant")


def members(obj: Column) -> Column:
    """All members of an object VARIANT as MAP<STRING, VARIANT>."""
    return F.try_variant_get(obj, "$", "map<string,variant>")


def json_kind(value: Column) -> Column:
    """JSON type of a VARIANT value: string, number, boolean, null, object or array; NULL if absent."""
    schema = F.schema_of_variant(value)
    return (
        F.when(value.isNull(), F.lit(None).cast("string"))
        .when(F.is_variant_null(value), "null")
        .when(schema == "STRING", "string")
        .when(schema == "BOOLEAN", "boolean")
        .when(schema.startswith("OBJECT"), "object")
        .when(schema.startswith("ARRAY"), "array")
        .otherwise("number")
    )


def is_integer_value(value: Column) -> Column:
    """True when a VARIANT number is an integer (no fractional part in its stored form)."""
    schema = F.schema_of_variant(value)
    return schema.isin("BIGINT", "INT", "SMALLINT", "TINYINT") | schema.rlike(r"^DECIMAL\([0-9]+,0\)$")


def value_text(value: Column, kind: Column) -> Column:
    """A string's unescaped content, or the JSON text of any other value."""
    return F.when(kind == "string", F.try_variant_get(value, "$", "string")).otherwise(F.to_json(value))


def lenient_text(value: Column) -> Column:
    """Text of a member for the SQL route: string content, other values as JSON text; null gives NULL."""
    return F.try_variant_get(value, "$", "string")


def lenient_double(value: Column, kind: Column) -> Column:
    """A JSON number, or a decimal number written as text, as DOUBLE; anything else NULL."""
    text = F.try_variant_get(value, "$", "string")
    return F.when(kind == "number", F.try_variant_get(value, "$", "double")).when(
        (kind == "string") & text.rlike(DECIMAL_TEXT), text.try_cast("double")
    )


def truncated_int(value: Column, kind: Column) -> tuple[Column, Column]:
    """Coerce a metric to INT by truncation toward zero; a quoted decimal counts as the number.

    Returns ``(int_value, bad)``: ``bad`` is true when a non-null value is not a
    finite decimal number or its truncation lies outside the 32-bit range.
    """
    text = F.try_variant_get(value, "$", "string")
    as_decimal = (
        F.when(kind == "number", F.try_variant_get(value, "$", "decimal(38,28)"))
        .when((kind == "string") & text.rlike(DECIMAL_TEXT), text.try_cast("decimal(38,28)"))
    )
    as_int = as_decimal.try_cast("int")
    present = kind.isNotNull() & (kind != "null")
    return as_int, present & as_int.isNull()
