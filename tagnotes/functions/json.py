"""Strict JSON parsing of entry headers and typed access to their fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Tokens of a header: JSON strings whole, bare non-finite numbers, and everything else.
_TOKENS = (r'(?s)"(?:[^"\\]|\\.)*"|(?<![0-9A-Za-z_.+-])(?:-?Infinity|NaN)(?![0-9A-Za-z_.])'
           r'|[^"NI-]+|.')
# JSON strings whole, other runs of the characters that numbers consist of, and everything else.
_WORDS = r'(?s)"(?:[^"\\]|\\.)*"|[-+.0-9A-Za-z]+|.'


def _finite_literals(header: Column) -> Column:
    """Replace bare NaN and Infinity (outside strings) by a number JSON accepts.

    Python's reader takes them as numbers; Spark's does not. They are rare, so the token pass
    runs only on headers that mention them.
    """
    tokens = F.regexp_extract_all(header, F.lit(_TOKENS), 0)
    fixed = F.array_join(
        F.transform(
            tokens,
            lambda t: F.when(t == "-Infinity", F.lit("-1e999"))
            .when(t.isin("NaN", "Infinity"), F.lit("1e999"))
            .otherwise(t),
        ),
        "",
    )
    return F.when(header.contains("NaN") | header.contains("Infinity"), fixed).otherwise(header)


def parse_strict(header: Column) -> Column:
    """Parse a header as exactly one JSON value; SQL null when it is not valid JSON.

    Spark's parser stops after the first value and ignores trailing text, so the header is
    wrapped as ``[header, "<sha256 of header>"]``: the wrapper only parses to a two-element
    array ending in that hash when the header is a single complete value. A JSON null comes back
    as a variant null, which is not a SQL null.
    """
    text = _finite_literals(header)
    digest = F.sha2(text, 256)
    wrapped = F.try_parse_json(F.concat(F.lit("["), text, F.lit(',"'), digest, F.lit('"]')))
    whole = (
        (F.try_variant_get(wrapped, "$[1]", "string") == digest)
        & F.try_variant_get(wrapped, "$[2]", "variant").isNull()
    )
    return F.when(whole, F.try_variant_get(wrapped, "$[0]", "variant"))


def numbers_as_strings(header: Column) -> Column:
    """Parse a valid header with every bare number as a string that keeps its digits as written."""
    words = F.regexp_extract_all(header, F.lit(_WORDS), 0)
    quoted = F.transform(
        words, lambda t: F.when(t.rlike(r"^-?([0-9]|Infinity$|NaN$)"), F.concat(F.lit('"'), t, F.lit('"'))).otherwise(t)
    )
    return F.try_parse_json(F.array_join(quoted, ""))


def kind(v: Column) -> Column:
    """Top-level JSON kind of a variant: OBJECT, ARRAY, STRING, VOID (null), BOOLEAN or a number."""
    return F.regexp_extract(F.schema_of_variant(v), r"^[A-Z]+", 0)


def field(v: Column, key: str) -> Column:
    """A key's value as a variant; SQL null when the key is absent."""
    return F.try_variant_get(v, f"$.{key}", "variant")


def as_array(v: Column) -> Column:
    """The value as an array of variants, null when it is not an array (JSON null included)."""
    return F.try_variant_get(v, "$", "array<variant>")


def as_string(v: Column) -> Column:
    """The value when it is a JSON string, else null."""
    return F.when(kind(v) == "STRING", v.cast("string"))


def object_keys(v: Column) -> Column:
    """Distinct keys of a JSON object in byte order, null when it is not an object."""
    return F.array_sort(F.map_keys(F.try_variant_get(v, "$", "map<string,variant>")))


def as_text(v: Column) -> Column:
    """A value as text: strings as they are, JSON null or absent as null, others as JSON."""
    k = kind(v)
    return F.when(k == "STRING", v.cast("string")).when(v.isNotNull() & (k != "VOID"), F.to_json(v))
