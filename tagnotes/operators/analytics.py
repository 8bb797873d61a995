"""Reports over the stored tables: tag statistics, per-tag front pages, link index, growth."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tagnotes.functions.dates import first_resource_date, rebase
from tagnotes.operators.joins import bounded_broadcast, pairs_within
from tagnotes.operators.search import tag_names, top_per_group
from tagnotes.sources.store import Store


def tag_counts(store: Store) -> DataFrame:
    """Per tag: distinct linked records, and those of them that are active (0 and 0 if none)."""
    recs = store.records.select(F.col("id").alias("record_id"), "is_active")
    per_tag = (
        store.record_tags.select("record_id", "tag_id").distinct()
        .join(recs, "record_id")
        .groupBy("tag_id")
        .agg(F.count(F.lit(1)).alias("records"), F.count_if("is_active").alias("active_records"))
    )
    return store.tags.select(F.col("id").alias("tag_id"), "name").join(per_tag, "tag_id", "left").select(
        "tag_id", "name",
        F.coalesce("records", F.lit(0)).cast("bigint").alias("records"),
        F.coalesce("active_records", F.lit(0)).cast("bigint").alias("active_records"),
    )


def tag_pairs(store: Store) -> DataFrame:
    """How many active records carry both tags of each pair of different linked tag names.

    Pairs come from each record's own distinct tag names (a self-join on the record, never a
    join of one tag's records with another's). ``pairs_within`` splits a record with a very
    large tag set over many tasks, so no record's pairs are built in one row or one task.
    """
    active = store.records.where("is_active").select(F.col("id").alias("record_id")).distinct()
    names = tag_names(store).join(active, "record_id", "left_semi").distinct()
    return (
        pairs_within(names, ["record_id"], "name")
        .groupBy(F.col("a").alias("tag_a"), F.col("b").alias("tag_b"))
        .agg(F.count(F.lit(1)).cast("bigint").alias("records"))
    )


def tag_lift(store: Store) -> DataFrame:
    """Tag pairs on active records scored by lift, for related-tag suggestions.

    ``lift = records * active / (records_a * records_b)``: how many times more often two tags
    meet on an active record than two independent tags of the same frequencies would. A very
    common tag pairs with many others by raw count but gets a lift near 1. ``active`` is the
    number of distinct active record ids; it is a one-row aggregate joined into the plan.
    """
    active = store.records.where("is_active").select(F.col("id").alias("record_id")).distinct()
    names = tag_names(store).join(active, "record_id", "left_semi").distinct()
    per_tag = names.groupBy("name").agg(F.count(F.lit(1)).alias("n"))
    total = active.agg(F.count(F.lit(1)).alias("_active")).withColumn("_one", F.lit(1))
    a = per_tag.select(F.col("name").alias("tag_a"), F.col("n").alias("records_a"))
    b = per_tag.select(F.col("name").alias("tag_b"), F.col("n").alias("records_b"))
    return (
        tag_pairs(store).join(a, "tag_a").join(b, "tag_b")
        .withColumn("_one", F.lit(1))
        .join(F.broadcast(total), "_one")
        .select(
            "tag_a", "tag_b", "records",
            F.col("records_a").cast("bigint").alias("records_a"),
            F.col("records_b").cast("bigint").alias("records_b"),
            F.round(F.col("records").cast("double") * F.col("_active")
                    / (F.col("records_a").cast("double") * F.col("records_b")), 6).alias("lift"),
        )
    )


def untagged_records(store: Store) -> DataFrame:
    """Records with no link to an existing tag, which no tag search can find."""
    linked = tag_names(store).select(F.col("record_id").alias("id")).distinct()
    return store.records.join(linked, "id", "left_anti").select(
        "id", "echo_token", "is_active", F.size("tags_cache").cast("int").alias("cache_size")
    )


def latest_per_tag(view: DataFrame, k: int = 5) -> DataFrame:
    """Per tag name, the ``k`` newest active records carrying it (ties by smaller id)."""
    rows = view.where("is_active").select(
        F.explode(F.array_distinct(F.filter("tags", lambda t: t.isNotNull()))).alias("tag"),
        "id", "echo_token", "created_at",
    )
    return top_per_group(rows, "tag", [F.desc("created_at"), F.asc("id")], k).select(
        "tag", F.col("rank").cast("int"), "id", "echo_token", "created_at"
    )


def resource_index(records: DataFrame) -> DataFrame:
    """Web links cited by records, one row per (record, position), with the lower-cased host."""
    return (
        records.select(F.col("id").alias("record_id"), F.posexplode("resources").alias("pos", "url"))
        .where(F.col("url").startswith("http://") | F.col("url").startswith("https://"))
        .select(
            "record_id",
            (F.col("pos") + 1).cast("int").alias("position"),
            F.lower(F.regexp_extract("url", r"^https?://([^/?#]*)", 1)).alias("host"),
            "url",
        )
    )


def rebase_to_resource_dates(records: DataFrame) -> DataFrame:
    """Each record's first resource date and its creation time moved to that date."""
    day = first_resource_date(F.col("resources"))
    return records.select(
        "id", day.alias("resource_date"), rebase(F.col("created_at"), day).alias("created_at")
    )


def records_by_month(records: DataFrame) -> DataFrame:
    """Records per UTC creation month, split into active and inactive."""
    return records.groupBy(F.to_date(F.date_trunc("month", "created_at")).alias("month")).agg(
        F.count(F.lit(1)).cast("bigint").alias("records"),
        F.count_if("is_active").cast("bigint").alias("active"),
        F.count_if(~F.col("is_active")).cast("bigint").alias("inactive"),
    )


def term_requests(searches: DataFrame) -> DataFrame:
    """Per search term as given: the number of searches asking for it at least once."""
    return (
        searches.select(F.explode(F.array_distinct(F.filter("wanted", lambda t: t.isNotNull()))).alias("term"))
        .groupBy("term")
        .agg(F.count(F.lit(1)).cast("bigint").alias("requests"))
    )


def popular_terms(searches: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most requested terms, ties by code point order, ranked 1..k.

    Counting combines map-side and the top ``k`` is taken per partition before one final merge.
    """
    top = term_requests(searches).orderBy(F.desc("requests"), F.asc("term")).limit(k)
    # At most k rows reach this window.
    w = Window.orderBy(F.desc("requests"), F.asc("term"))
    return top.withColumn("rank", F.row_number().over(w).cast("int"))


def popular_terms_found(searches: DataFrame, tags: DataFrame, k: int = 20) -> DataFrame:
    """``popular_terms`` with whether a stored tag has exactly that name."""
    names = bounded_broadcast(tags.select("name").distinct().withColumn("found", F.lit(True)))
    top = popular_terms(searches, k)
    return top.join(names, top["term"] == names["name"], "left").select(
        "rank", "term", "requests", F.coalesce("found", F.lit(False)).alias("found")
    )
