"""Parsing, validating and normalising entry headers, and marking what the store would refuse.

All checks run as one projection over the blocks: the header is parsed once into a variant and
every verdict is a column. Failures are data, carried in ``reject_reason``; the first reason that
applies wins, in this order:

1. ``invalid_json``        the header is not exactly one JSON value
2. ``not_object``          the value is an array, string, number, boolean or null
3. ``missing_field``       echoToken, summary, tags or resources is absent (JSON null is present)
4. ``tags_not_array``      tags is not an array (null included)
5. ``resources_not_array`` resources is not an array (null included)
6. ``tag_not_string``      a tag is not a string (null included)
7. ``nul_character``       U+0000 in the token, summary, body, a tag or a resource
8. ``invalid_token``       the token is not a string, or longer than 64 characters
9. ``invalid_summary``     the summary is null, an object or an array
10. ``invalid_resource``   a resource is neither a string nor null
11. ``invalid_is_active``  isActive is given but is neither a boolean nor a boolean word
12. ``tag_too_long``       a lower-cased tag is longer than 128 characters
13. ``duplicate_tag``      two tags are equal after lower-casing
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagnotes.functions import json as J
from tagnotes.functions import text as T
from tagnotes.functions.dates import first_resource_date
from tagnotes.session import configure

REQUIRED_KEYS = ["echoToken", "summary", "tags", "resources"]
HEADER_REASONS = ["invalid_json", "not_object", "missing_field", "tags_not_array", "resources_not_array"]
REASONS = [
    *HEADER_REASONS, "tag_not_string", "nul_character", "invalid_token", "invalid_summary", "invalid_resource",
    "invalid_is_active", "tag_too_long", "duplicate_tag",
]
MAX_TOKEN_CHARS = 64
MAX_TAG_CHARS = 128

# Boolean words for isActive given as a string, after trimming and lower-casing: every non-empty
# prefix of true/false/yes/no, plus on, of, off, 1 and 0.
TRUE_WORDS = ["t", "tr", "tru", "true", "y", "ye", "yes", "on", "1"]
FALSE_WORDS = ["f", "fa", "fal", "fals", "false", "n", "no", "of", "off", "0"]


def _has_nul(c: Column) -> Column:
    return F.coalesce(c.contains("\u0000"), F.lit(False))


def judge_blocks(blocks: DataFrame) -> DataFrame:
    """Parse, validate, normalise and check every block in one pass.

    Adds: ``reject_reason``, ``header_reason`` (reasons 1-5 only), ``missing_fields``, ``keys``,
    ``echo_token``, ``token_text`` and ``summary_text`` (header values as text), ``summary``,
    ``has_non_string_tag``, ``tags`` (lower-cased), ``tags_written`` (as given),
    ``resources``, ``resource_count``, ``is_active``, ``is_active_given``, ``preview_active``
    and ``resource_date``.
    """
    configure(blocks.sparkSession)
    meta = F.col("_meta")
    kind = J.kind(meta)
    is_obj = kind == "OBJECT"
    f_tok, f_sum, f_tags, f_res, f_act = (J.field(meta, k) for k in REQUIRED_KEYS + ["isActive"])
    tags_v = J.as_array(f_tags)
    res_v = J.as_array(f_res)

    missing = F.when(
        is_obj,
        F.filter(
            F.array(*[F.when(J.field(meta, k).isNull(), F.lit(k)) for k in REQUIRED_KEYS]),
            lambda x: x.isNotNull(),
        ),
    )
    header_reason = (
        F.when(meta.isNull(), "invalid_json")
        .when(~is_obj, "not_object")
        .when(F.size(missing) > 0, "missing_field")
        .when(tags_v.isNull(), "tags_not_array")
        .when(res_v.isNull(), "resources_not_array")
    )

    sum_kind = J.kind(f_sum)
    summary = F.when(sum_kind == "STRING", f_sum.cast("string")).when(
        ~sum_kind.isin("OBJECT", "ARRAY", "VOID"),
        J.field(J.numbers_as_strings(F.col("header")), "summary").cast("string"),
    )
    act_kind = J.kind(f_act)
    act_word = F.lower(T.strip_ws(f_act.cast("string")))
    act_given = f_act.isNotNull() & (act_kind != "VOID")
    is_active = (
        F.when(~act_given, F.lit(True))
        .when(act_kind == "BOOLEAN", f_act.cast("boolean"))
        .when(act_kind == "STRING",
              F.when(act_word.isin(TRUE_WORDS), True).when(act_word.isin(FALSE_WORDS), False))
    )

    def as_written(value: Column, key: str) -> Column:
        # A number keeps its digits as they stand in the header.
        number = ~J.kind(value).isin("STRING", "OBJECT", "ARRAY", "VOID", "BOOLEAN")
        text = F.when(number, J.field(J.numbers_as_strings(F.col("header")), key).cast("string")).otherwise(J.as_text(value))
        return F.when(is_obj, text)

    staged = blocks.withColumn("_meta", J.parse_strict(F.col("header"))).select(
        *blocks.columns,
        header_reason.alias("header_reason"),
        missing.alias("missing_fields"),
        F.when(is_obj, J.object_keys(meta)).alias("keys"),
        F.when(is_obj, J.as_string(f_tok)).alias("echo_token"),
        as_written(f_tok, "echoToken").alias("token_text"),
        as_written(f_sum, "summary").alias("summary_text"),
        F.when(is_obj, summary).alias("summary"),
        F.transform(tags_v, lambda x: F.when(J.kind(x) == "STRING", F.lower(x.cast("string")))).alias("tags"),
        F.transform(tags_v, J.as_string).alias("tags_written"),
        F.exists(tags_v, lambda x: J.kind(x) != "STRING").alias("has_non_string_tag"),
        F.transform(res_v, J.as_string).alias("resources"),
        F.exists(res_v, lambda x: ~J.kind(x).isin("STRING", "VOID")).alias("_bad_resource"),
        F.size(res_v).alias("resource_count"),
        F.when(is_obj, is_active).alias("is_active"),
        F.when(is_obj, act_given).alias("is_active_given"),
        F.when(is_obj, F.when(f_act.isNull(), F.lit(True)).when(act_kind == "VOID", F.lit(None))
               .otherwise(is_active)).alias("preview_active"),
    )

    tok, tags = F.col("echo_token"), F.col("tags")
    nul = (
        _has_nul(tok) | _has_nul(F.col("summary")) | _has_nul(F.col("content"))
        | F.exists(tags, _has_nul) | F.exists(F.col("resources"), _has_nul)
    )
    store_reason = (
        F.when(F.col("has_non_string_tag"), "tag_not_string")
        .when(nul, "nul_character")
        .when(tok.isNull() | (F.length(tok) > MAX_TOKEN_CHARS), "invalid_token")
        .when(F.col("summary").isNull(), "invalid_summary")
        .when(F.col("_bad_resource"), "invalid_resource")
        .when(F.col("is_active_given") & F.col("is_active").isNull(), "invalid_is_active")
        .when(F.exists(tags, lambda t: F.length(t) > MAX_TAG_CHARS), "tag_too_long")
        .when(F.size(F.array_distinct(tags)) != F.size(tags), "duplicate_tag")
    )
    return staged.withColumn(
        "reject_reason", F.coalesce(F.col("header_reason"), store_reason)
    ).withColumn(
        "resource_date",
        F.when(F.col("reject_reason").isNull(), first_resource_date(F.col("resources"))),
    ).drop("_bad_resource")


def parse_headers(judged: DataFrame) -> DataFrame:
    """Per block: ``invalid_json`` / ``not_object`` or null, and the object's sorted keys."""
    reason = F.when(F.col("header_reason").isin("invalid_json", "not_object"), F.col("header_reason"))
    return judged.select("path", "block_pos", reason.alias("reject_reason"), "keys")


def validate_headers(judged: DataFrame) -> DataFrame:
    """Per block: the first header-level reason (1-5 above) and the absent required keys."""
    return judged.select(
        "path", "block_pos", F.col("header_reason").alias("reject_reason"), "missing_fields"
    )


def normalize_records(judged: DataFrame) -> DataFrame:
    """Typed fields of every block whose header passes validation."""
    return judged.where(F.col("header_reason").isNull()).select(
        "path", "block_pos", "echo_token", "summary", "content", "tags", "resources",
        "is_active", "is_active_given",
    )


def enforce_constraints(judged: DataFrame) -> DataFrame:
    """Per block: the first reason of the whole list, null when the block is accepted."""
    return judged.select("path", "block_pos", "reject_reason")


def accepted(judged: DataFrame) -> DataFrame:
    """Blocks the store takes."""
    return judged.where(F.col("reject_reason").isNull())


def reject_report(judged: DataFrame) -> DataFrame:
    """The error log: one row per rejected block with its reason and raw header."""
    return judged.where(F.col("reject_reason").isNotNull()).select(
        "path", "block_pos", "echo_token", "reject_reason", "missing_fields", "header"
    )
