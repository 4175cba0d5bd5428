"""Column expressions that read row-change envelopes.

An envelope is UTF-8 JSON. A wrapped envelope has a top-level ``payload`` object
(and usually a ``schema``); a bare one carries ``before``, ``after``, ``op`` and
``source`` at the top level. Values are parsed to VARIANT, which keeps JSON
numbers as exact decimals, and read with ``try_variant_get`` so that malformed
or unexpected input gives NULL instead of failing the job.

Money may be carried as base64 text of a big-endian two's-complement integer,
declared in the schema as a ``bytes`` field named
``org.apache.kafka.connect.data.Decimal`` with a ``scale`` parameter.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DECIMAL_LOGICAL_TYPE = "org.apache.kafka.connect.data.Decimal"
SCHEMA_FIELDS_TYPE = (
    "array<struct<field: string, fields: array<struct<field: string, type: string,"
    " name: string, parameters: map<string, string>>>>>"
)
IMAGE_MAP_TYPE = "map<string, variant>"


def value_text(value: Column) -> Column:
    """The value bytes as text, invalid UTF-8 sequences replaced by U+FFFD."""
    return F.make_valid_utf8(value.cast("string"))


def sealed(value: Column) -> Column:
    """VARIANT array of the value and a checksum of its text, for :func:`envelope`.

    A parser may stop after the first complete value. The checksum is only read as the
    second element if the text before it is exactly one JSON value.
    """
    raw = value.cast("string")
    return F.try_parse_json(F.concat(F.lit("["), raw, F.lit(","), F.xxhash64(raw).cast("string"), F.lit("]")))


def envelope(seal: Column, value: Column) -> Column:
    """VARIANT of a value that is valid UTF-8 holding one complete JSON object; else NULL.

    Text that parses as JSON and starts with ``{`` is an object, which avoids
    materialising the whole envelope to test its type.
    """
    raw = value.cast("string")
    whole = F.try_variant_get(seal, "$[1]", "bigint") == F.xxhash64(raw)
    is_object_text = F.ltrim(raw, F.lit(" \t\r\n")).startswith("{")
    return F.when(F.is_valid_utf8(raw) & is_object_text & whole, F.try_variant_get(seal, "$[0]", "variant"))


def is_object(v: Column, path: str) -> Column:
    return F.coalesce(F.try_variant_get(v, path, IMAGE_MAP_TYPE).isNotNull(), F.lit(False))


def wrapped(v: Column) -> Column:
    """True when the envelope has a top-level ``payload`` object."""
    return is_object(v, "$.payload")


def has_schema(v: Column) -> Column:
    return is_object(v, "$.schema")


def image_get(image: Column, field: str, type_: str) -> Column:
    return F.try_variant_get(image, f"$.{field}", type_)


def decimal_fields(v: Column) -> Column:
    """Fields of the schema's ``after`` entry declared as base64 decimals:
    ``array<struct<field, scale>>``; empty when the envelope has no schema."""
    entries = F.try_variant_get(v, "$.schema.fields", SCHEMA_FIELDS_TYPE)
    after = F.filter(F.coalesce(entries, F.array()), lambda e: e["field"] == "after")
    fields = F.flatten(F.transform(after, lambda e: F.coalesce(e["fields"], F.array())))
    encoded = F.filter(
        fields, lambda f: (f["type"] == "bytes") & (f["name"] == DECIMAL_LOGICAL_TYPE)
    )
    return F.transform(
        encoded,
        lambda f: F.struct(
            f["field"].alias("field"),
            F.coalesce(
                F.try_element_at(f["parameters"], F.lit("scale")).try_cast("int"), F.lit(0)
            ).alias("scale"),
        ),
    )


def decode_base64_decimal(text: Column, scale: Column | int, type_: str = "decimal(18,2)") -> Column:
    """Base64 of a big-endian two's-complement integer, divided by 10^scale.

    Repeated sign bytes are dropped first, so any length is read; malformed input and
    values that ``type_`` cannot hold give NULL.
    """
    h = F.hex(F.try_to_binary(text, F.lit("base64")))
    short = F.regexp_replace(h, "^(?:(?:00)+(?=[0-7])|(?:FF)+(?=[89A-F]))", "")
    sign = F.when(F.substring(short, 1, 1).isin(*"89ABCDEF"), "F").otherwise("0")
    padded = F.when(F.length(short).between(1, 32), F.lpad(short, 32, sign))
    high = F.conv(F.substring(padded, 1, 16), 16, -10).try_cast("decimal(20,0)")
    low = F.conv(F.substring(padded, 17, 16), 16, 10).try_cast("decimal(20,0)")
    word = F.lit(str(1 << 64)).cast("decimal(20,0)")
    unscaled = F.try_add(F.try_multiply(high, word), low).try_cast("decimal(38,0)")
    s = F.lit(scale) if isinstance(scale, int) else scale
    return F.try_divide(unscaled, F.pow(F.lit(10), s).cast("decimal(38,0)")).try_cast(type_)
