"""Column expressions for file names, byte decoding, markers and white space.

Everything here returns a Spark ``Column`` built from built-in functions, so it runs inside
whole-stage code generation on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Entry markers of the note format: header start, header end, and the body separator.
START_MARKER = "<<<<.<<<<.<<<<"
END_MARKER = ">>>>.>>>>.>>>>"
SEPARATOR = "----------"

# Python's notion of white space as a regex class: the Unicode White_Space property plus the
# four information separators U+001C..U+001F.
WS = r"[\p{IsWhite_Space}\x1c-\x1f]"
# Suffix of the last path component: text after its last dot, where a leading dot of a hidden
# name does not count.
SUFFIX = r"[^/]\.([^./]*)\z"

_FFFD_AS_LATIN1 = "ï¿½"


# The same set as a plain string, derived from Python's own white space test, for btrim.
WS_CHARS = "".join(chr(c) for c in range(0x3001) if chr(c).isspace())


def strip_ws(col: Column) -> Column:
    """Trim Python white space from both ends (a character-set trim, linear in the padding)."""
    return F.btrim(col, F.lit(WS_CHARS))


def file_suffix(path: Column) -> Column:
    """Lower-cased suffix of the file name, '' when the name has no dot."""
    return F.lower(F.regexp_extract(path, SUFFIX, 1))


def path_part(path: Column, index: int) -> Column:
    """Path component by 0-based position, null when the path is shorter."""
    return F.get(F.split(path, "/"), index)


def is_hidden_path(path: Column) -> Column:
    """True when any path component starts with '_' or '.'."""
    return F.exists(F.split(path, "/"), lambda c: c.startswith("_") | c.startswith("."))


def decode_utf8_dropping(content: Column) -> Column:
    """Decode bytes as UTF-8, dropping every byte that is not part of a well-formed sequence.

    Valid input is taken as is. Otherwise the bytes are viewed one character per byte, split on
    genuine U+FFFD sequences, each piece is repaired (bad bytes become U+FFFD), the repair marks
    are removed, and the pieces are joined back with U+FFFD. The result equals decoding with the
    bad bytes ignored.
    """
    raw = content.cast("string")
    pieces = F.split(F.decode(content, "ISO-8859-1"), _FFFD_AS_LATIN1, -1)
    repaired = F.transform(
        pieces,
        lambda p: F.regexp_replace(
            F.make_valid_utf8(F.encode(p, "ISO-8859-1").cast("string")), "�", ""
        ),
    )
    return F.when(F.is_valid_utf8(raw), raw).otherwise(F.array_join(repaired, "�"))


def normalize_newlines(text: Column) -> Column:
    """Turn CR LF pairs and lone CRs into LF."""
    return F.regexp_replace(text, r"\r\n?", "\n")


def count_occurrences(text: Column, needle: str) -> Column:
    """Number of non-overlapping occurrences of a literal string."""
    return ((F.length(text) - F.length(F.replace(text, F.lit(needle), F.lit("")))) / len(needle)).cast(
        "int"
    )


def word_set(text: Column) -> Column:
    """Distinct lower-cased pieces of a text split on Python white space."""
    words = F.split(F.lower(text), WS + "+", -1)
    return F.array_distinct(F.filter(words, lambda w: F.length(w) > 0))
