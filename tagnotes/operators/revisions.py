"""What changed between consecutive versions of an entry.

All accepted versions are numbered in the order of token and load position, so the version before
another one simply has the number before. No window over a token is needed, and a token that stands in
a tenth of all files is spread like any other. Bodies are compared by how often each line occurs: a
version adds its lines to its own comparison and subtracts them from the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagnotes.operators.ids import rank_rows

HEADER_FIELDS = ("summary", "tags", "resources", "is_active")


def revision_diff(accepted: DataFrame) -> DataFrame:
    """One row per version whose token an earlier version has, compared with the nearest such version.

    ``changed`` names the header fields that differ. ``chars_added`` counts the characters of lines that
    the body holds more often than the previous one, ``chars_removed`` those of lines it holds less
    often; moved lines count in neither.
    """
    place = ["echo_token", "path", "block_pos"]
    numbered = rank_rows(accepted.select(*place, *HEADER_FIELDS), place, "_n")
    before = numbered.select((F.col("_n") + 1).alias("_n"), F.struct(*place, *HEADER_FIELDS).alias("_before"))
    pairs = numbered.join(before, "_n").where(F.col("echo_token") == F.col("_before.echo_token"))
    ends = pairs.select("path", "block_pos", "_n", F.lit(1).alias("_sign")).union(
        pairs.select("_before.path", "_before.block_pos", "_n", F.lit(-1)))
    lines = (
        accepted.select("path", "block_pos", "content").join(ends, ["path", "block_pos"])
        .select("_n", "_sign", F.explode(F.split("content", "\n")).alias("_line"))
        .groupBy("_n", F.md5("_line").alias("_line")).agg(F.sum("_sign").alias("_more"), F.max(F.length("_line")).alias("_size"))
        .groupBy("_n").agg(F.sum(F.greatest("_more", F.lit(0)) * F.col("_size")).alias("chars_added"),
                           F.sum(F.greatest(-F.col("_more"), F.lit(0)) * F.col("_size")).alias("chars_removed"))
    )
    changed = F.filter(F.array(*[F.when(~F.col(c).eqNullSafe(F.col(f"_before.{c}")), F.lit(c)) for c in HEADER_FIELDS]),
                       lambda c: c.isNotNull())
    return pairs.join(lines, "_n").select(
        *place, F.col("_before.path").alias("previous_path"), F.col("_before.block_pos").alias("previous_block_pos"),
        changed.alias("changed"), "chars_added", "chars_removed")
