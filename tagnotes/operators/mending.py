"""Rescuing rejected entries, and searches that find nothing.

Rejected entries whose headers are nearly right are judged again with the header they were meant to have.
Search terms that name no tag are replaced by the stored tag that needs the fewest edits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagnotes.functions import text as T
from tagnotes.functions.lenient import as_strict_json, mended_header
from tagnotes.operators.analytics import tag_counts
from tagnotes.operators.search import search_hit_counts, search_view
from tagnotes.operators.validate import judge_blocks
from tagnotes.session import fresh_folder
from tagnotes.sources.store import Store, write_table


def mend_rejects(judged: DataFrame, blocks: list[str]) -> DataFrame:
    """All judged blocks, the rejected ones judged again after their headers are mended.

    ``blocks`` names the columns that the blocks had before they were judged. The new column
    ``first_reason`` has the reason before mending, null for entries that were accepted at once.
    """
    reason = F.col("reject_reason")
    refused = judged.where(reason.isNotNull()).select(*blocks, reason.alias("first_reason"))
    # The strict text is a column of its own, so that it is made once for each header.
    strict = refused.withColumn("_strict", as_strict_json(F.col("header")))
    mended = judge_blocks(strict.withColumn("header", mended_header(F.col("_strict"))).drop("_strict"))
    return judged.where(reason.isNull()).withColumn("first_reason", F.lit(None).cast("string")).unionByName(mended)


def _edits_allowed(length: Column) -> Column:
    return F.when(length <= 2, 0).when(length <= 5, 1).otherwise(2)


def _folded(text: Column) -> Column:
    return F.lower(T.strip_ws(text))


def _piece_start(piece: Column, length: Column, edits: Column) -> Column:
    return F.floor(piece * length / (edits + 1)).cast("int")


def nearest_names(terms: DataFrame, names: DataFrame) -> DataFrame:
    """For each ``term``, the name within reach that takes the fewest edits: term and name.

    An edit adds, drops or replaces one character. Case and surrounding white space don't count. Terms
    of up to 2 characters allow no edit, of up to 5 one, longer ones two. ``names`` has name and weight;
    of equally near names the greatest weight wins, then code point order. Null terms have no name.

    A name cut into one piece more than the edits allowed has a piece that no edit touches. That piece stands in
    the term, moved by at most as many places. So terms and names are joined on such pieces, and only
    pairs that share one are measured.
    """
    edits, length, piece = F.col("edits"), F.col("length"), F.col("piece")
    start = _piece_start(piece, length, edits)
    size = _piece_start(piece + 1, length, edits) - start
    keys = ["edits", "length", "piece", "part"]
    names = names.select("name", "weight", _folded(F.col("name")).alias("near"))
    cut_names = (
        names.withColumn("length", F.length("near")).withColumn("edits", F.explode(F.array(*map(F.lit, range(3)))))
        .withColumn("piece", F.explode(F.sequence(F.lit(0), edits)))
        .select("name", "weight", "near", "edits", "length", "piece", F.substring("near", start + 1, size).alias("part"))
    )
    asked = terms.where(F.col("term").isNotNull()).select("term").distinct().withColumn("folded", _folded(F.col("term")))
    own, moved = F.length("folded"), F.col("moved")
    cut_terms = (
        asked.withColumn("edits", _edits_allowed(own))
        .withColumn("length", F.explode(F.sequence(F.greatest(own - edits, F.lit(0)), own + edits)))
        .withColumn("piece", F.explode(F.sequence(F.lit(0), edits)))
        .withColumn("moved", F.explode(F.sequence(-edits, edits)))
        .where((start + moved >= 0) & (start + moved + size <= own))
        .select("term", "folded", "edits", "length", "piece", F.substring("folded", start + moved + 1, size).alias("part"))
        .distinct()
    )
    distance = F.levenshtein("folded", "near")
    return (
        cut_terms.join(cut_names, keys).where(distance <= edits)
        .groupBy("term").agg(F.min(F.struct(distance.alias("d"), (-F.col("weight")).alias("w"), "name"))["name"].alias("name"))
    )


def mend_searches(searches: DataFrame, store: Store) -> DataFrame:
    """Searches that find nothing, with their misspelt terms replaced, and what they find then.

    Columns: search_id, wanted, mended and hits. ``mended`` has no nulls; it is null, with 0 hits, where no
    term can be replaced or left out, or where none would be left.
    """
    spark, view = searches.sparkSession, search_view(store)
    without_hits = search_hit_counts(searches, view).where("hits = 0").select("search_id")
    failed = write_table(searches.join(without_hits, "search_id").select("search_id", "wanted", "active_only"),
                         fresh_folder(spark, "failed-searches"))
    terms = failed.select("search_id", F.posexplode("wanted").alias("place", "term")).where(F.col("term").isNotNull())
    unknown = terms.select("term").distinct().join(store.tags, F.col("term") == F.col("name"), "left_anti")
    near = nearest_names(unknown, tag_counts(store).select("name", F.col("active_records").alias("weight")))
    replaced = terms.join(near, "term", "left").groupBy("search_id").agg(F.array_sort(F.collect_list(
        F.struct("place", F.coalesce("name", "term").alias("term"))))["term"].alias("mended"))
    changed = F.when(~F.col("mended").eqNullSafe(F.col("wanted")), F.col("mended"))
    mended = write_table(failed.join(replaced, "search_id", "left").withColumn("mended", changed),
                         fresh_folder(spark, "mended-searches"))
    again = mended.where(F.col("mended").isNotNull()).select("search_id", "active_only", F.col("mended").alias("wanted"))
    hits = search_hit_counts(again, view).select("search_id", "hits")
    return mended.join(hits, "search_id", "left").select(
        "search_id", "wanted", "mended", F.coalesce("hits", F.lit(0)).cast("long").alias("hits"))
