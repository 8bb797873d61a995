"""Reading entry headers that are nearly JSON, and writing them again as valid headers.

Authors write Python dictionaries, leave a comma behind the last element or a note behind the closing
brace. What such a header means is plain, so it can be mended without asking the author.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from tagnotes.functions import json as J

_STRING = r'"(?:[^"\\]|\\[^\x00-\x1f])*+"'
_QUOTED = r"'(?:[^'\\]|\\[^\x00-\x1f])*+'"
_NUMBER = r"-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][-+]?[0-9]+)?|-?Infinity|NaN"
# A number, true, null or any other bare word. A colon belongs to it, so a number used as a key stays invalid.
_WORD = r"[-+.\w]+(?:[ \t\r\n]*:)?"
# A comma behind the last element, with the bracket that closes the list or object.
_LAST_COMMA = r",[ \t\r\n]*[\]}]"
_TOKENS = rf"""(?s){_STRING}|{_QUOTED}|{_WORD}|{_LAST_COMMA}|[^"',\w.+-]+|."""


def _in_double_quotes(token: Column) -> Column:
    """A string in single quotes as a JSON string."""
    inner = F.substring(token, F.lit(2), F.length(token) - 2)
    inner = F.regexp_replace(inner, r"(?s)(\\[^'])|\\(')", "$1$2")
    inner = F.regexp_replace(inner, r'(?s)(\G(?:[^"\\]|\\.)*+)"', r'$1\\"')
    return F.concat(F.lit('"'), inner, F.lit('"'))


def _escaped(token: Column) -> Column:
    """The token with raw control characters as JSON escapes."""
    every = reduce(lambda t, c: F.replace(t, F.lit(chr(c)), F.lit(f"\\u{c:04x}")), range(32), token)
    return F.when(token.rlike(r"[\x00-\x1f]"), every).otherwise(token)


def _mended_token(token: Column) -> Column:
    return (
        F.when(token.startswith('"') & (F.length(token) > 1), _escaped(token))
        .when(token.startswith("'") & (F.length(token) > 1), _escaped(_in_double_quotes(token)))
        .when(token.rlike(f"^(?:{_NUMBER})$"), F.concat(F.lit('"'), token, F.lit('"')))
        .when(token.rlike(f"^{_LAST_COMMA}$"), F.right(token, F.lit(1)))
        .otherwise(token)
    )


def as_strict_json(header: Column) -> Column:
    """The header as strict JSON text whose numbers are strings; still invalid if it can't be mended.

    Strings may stand in single quotes and hold raw control characters, and a comma may precede a
    closing bracket or brace.
    """
    tokens = F.regexp_extract_all(header, F.lit(_TOKENS), F.lit(0))
    return F.array_join(F.transform(tokens, _mended_token), "")


def _list_text(value: Column, distinct: bool) -> Column:
    """JSON text of a header's list: nothing is an empty list, a lone string a list of one.

    ``distinct`` drops nulls and repeats that differ in case only.
    """
    kind = J.kind(value)
    items = F.transform(J.as_array(value), lambda x: F.when(
        J.kind(x) == "BOOLEAN", F.concat(F.lit('"'), F.to_json(x), F.lit('"'))).otherwise(F.to_json(x)))
    if distinct:
        items = F.filter(items, lambda t: t != "null")
        lowered = F.transform(items, F.lower)
        items = F.filter(items, lambda t, i: F.array_position(lowered, F.lower(t)) == i + 1)
    return (
        F.when(value.isNull() | (kind == "VOID"), "[]")
        .when(kind == "STRING", F.concat(F.lit("["), F.to_json(value), F.lit("]")))
        .when(kind == "ARRAY", F.concat(F.lit("["), F.array_join(items, ","), F.lit("]")))
        .otherwise(F.to_json(value))
    )


def mended_header(strict: Column) -> Column:
    """A valid header for the output of ``as_strict_json``, where its meaning is plain.

    Text after a closed object or array is dropped, and an array of one object stands for the object.
    Anything else that is not an object is returned as it is.
    """
    whole = F.when(strict.rlike(r"^[ \t\r\n]*[\[{]"), F.try_parse_json(strict))
    only = F.try_variant_get(whole, "$[0]", "variant")
    alone = (F.size(J.as_array(whole)) == 1) & (J.kind(only) == "OBJECT")
    meta = F.when(alone, only).otherwise(whole)
    fields = [F.when(J.field(meta, k).isNotNull(), F.concat(F.lit(f'"{k}":'), F.to_json(J.field(meta, k))))
              for k in ("echoToken", "summary", "isActive")]
    fields += [F.concat(F.lit(f'"{k}":'), _list_text(J.field(meta, k), k == "tags")) for k in ("tags", "resources")]
    return F.when(J.kind(meta) == "OBJECT", F.concat(F.lit("{"), F.concat_ws(",", *fields), F.lit("}"))).otherwise(
        F.coalesce(F.to_json(meta), strict))
