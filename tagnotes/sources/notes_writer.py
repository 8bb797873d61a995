"""Writing stored records back as note files, from which a load restores them.

Markers and hyphens inside header values are spelled as JSON escapes, so they can't end a header or a
body. Only what the note format can't hold is set aside, with a reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagnotes.functions import text as T
from tagnotes.operators.validate import MAX_TAG_CHARS, MAX_TOKEN_CHARS

ENTRIES_PER_FILE = 200


def _nul(text: Column) -> Column:
    return F.coalesce(F.contains(text, F.lit("\0")), F.lit(False))


def unwritable_reason() -> Column:
    """Why a record would not come back from a note file as it is; null if it would."""
    tags, content = F.col("tags_cache"), F.col("content")
    return (
        F.when(F.exists(tags, lambda t: t.isNull()), "tag_not_string")
        .when(_nul(F.concat("echo_token", "summary", "content")) | F.exists(tags, _nul) | F.exists("resources", _nul),
              "nul_character")
        .when(F.length("echo_token") > MAX_TOKEN_CHARS, "invalid_token")
        .when(F.exists(tags, lambda t: F.length(t) > MAX_TAG_CHARS), "tag_too_long")
        .when(F.size(F.array_distinct(tags)) != F.size(tags), "duplicate_tag")
        .when(F.exists(tags, lambda t: F.lower(t) != t), "tag_not_lower_case")
        .when(content.contains(T.SEPARATOR), "separator_in_content")
        .when(content.contains(T.START_MARKER), "marker_in_content")
        .when(content.contains("\r"), "carriage_return_in_content")
        .when(T.strip_ws(content) != content, "space_around_content")
    )


def entry_text() -> Column:
    """A record as an entry of a note file."""
    header = F.to_json(F.struct(
        F.col("echo_token").alias("echoToken"), "summary", F.col("tags_cache").alias("tags"), "resources",
        F.col("is_active").alias("isActive")))
    for sign in "<>-":  # the signs that markers and separators consist of
        header = F.replace(header, F.lit(sign), F.lit(f"\\u{ord(sign):04x}"))
    return F.concat_ws("\n", F.lit(T.START_MARKER), header, F.lit(T.END_MARKER), "content", F.lit(T.SEPARATOR))


def write_notes(records: DataFrame, folder: str) -> DataFrame:
    """Write each token's record with the greatest id as an entry of a text file below ``folder``/notes.

    The others, and records that the format can't hold, are listed in ``folder``/set_aside, which is returned.
    """
    newest = records.groupBy(F.col("echo_token").alias("_token")).agg(F.max("id").alias("_newest"))
    judged = records.join(newest, F.col("echo_token") == F.col("_token")).withColumn(
        "reason", F.when(F.col("id") < F.col("_newest"), "repeated_token").otherwise(unwritable_reason()))
    judged.where(F.col("reason").isNull()).select(entry_text()).write.option(
        "maxRecordsPerFile", ENTRIES_PER_FILE).option("compression", "none").text(f"{folder}/notes")
    aside = judged.where(F.col("reason").isNotNull()).select("id", "echo_token", "reason")
    aside.write.parquet(f"{folder}/set_aside")
    return records.sparkSession.read.parquet(f"{folder}/set_aside")
