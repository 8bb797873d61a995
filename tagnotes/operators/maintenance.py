"""Store maintenance: integrity report, repair, cascading deletes and health figures.

Parquet cannot enforce keys, so duplicate ids, duplicate tokens and dangling links are possible
and are reported or repaired here with grouped counts and anti joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagnotes.operators.joins import bounded_broadcast
from tagnotes.operators.validate import MAX_TAG_CHARS, MAX_TOKEN_CHARS
from tagnotes.sources.store import Store


def _groups(df: DataFrame, table: str, rule: str, key_cols: list[str], min_rows: int = 2,
            where=None) -> DataFrame:
    src = df if where is None else df.where(where)
    key = F.col(key_cols[0]).cast("string") if len(key_cols) == 1 else F.concat_ws(
        ":", *[F.col(c).cast("string") for c in key_cols]
    )
    return (
        src.groupBy(*key_cols)
        .agg(F.count(F.lit(1)).alias("row_count"))
        .where(F.col("row_count") >= min_rows)
        .select(F.lit(table).alias("table_name"), F.lit(rule).alias("rule"),
                key.alias("key"), F.col("row_count").cast("bigint"))
    )


def check_integrity(store: Store) -> DataFrame:
    """One row per violation group; empty when the store is clean."""
    recs, tags, links = store.records, store.tags, store.record_tags
    missing_record = links.join(recs.select(F.col("id").alias("record_id")).distinct(),
                                "record_id", "left_anti")
    missing_tag = links.join(tags.select(F.col("id").alias("tag_id")).distinct(), "tag_id", "left_anti")
    parts = [
        _groups(recs, "records", "duplicate_id", ["id"]),
        _groups(recs, "records", "duplicate_token", ["echo_token"]),
        _groups(tags, "tags", "duplicate_id", ["id"]),
        _groups(tags, "tags", "duplicate_name", ["name"]),
        _groups(links, "record_tags", "duplicate_link", ["record_id", "tag_id"]),
        _groups(missing_record, "record_tags", "missing_record", ["record_id", "tag_id"], 1),
        _groups(missing_tag, "record_tags", "missing_tag", ["record_id", "tag_id"], 1),
        _groups(recs, "records", "token_too_long", ["echo_token"], 1,
                F.length("echo_token") > MAX_TOKEN_CHARS),
        _groups(tags, "tags", "name_too_long", ["name"], 1, F.length("name") > MAX_TAG_CHARS),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def repair_store(store: Store) -> Store:
    """Keep the greatest id per token and one copy of each link between existing rows.

    Links of dropped records are not moved to the kept row; tag caches are not changed.
    """
    keep = store.records.groupBy("echo_token").agg(F.max("id").alias("id"))
    records = store.records.join(keep, ["echo_token", "id"], "left_semi")
    kept_ids = records.select(F.col("id").alias("record_id")).distinct()
    tag_ids = store.tags.select(F.col("id").alias("tag_id")).distinct()
    links = (
        store.record_tags.dropDuplicates(["record_id", "tag_id"])
        .join(kept_ids, "record_id", "left_semi")
        .join(bounded_broadcast(tag_ids), "tag_id", "left_semi")
        .select("record_id", "tag_id")
    )
    return Store(records, store.tags, links)


def purge_inactive(store: Store) -> Store:
    """Delete inactive records and every link to them; tags stay."""
    gone = store.records.where(~F.col("is_active")).select(F.col("id").alias("record_id"))
    return Store(
        store.records.where(F.col("is_active")),
        store.tags,
        store.record_tags.join(gone, "record_id", "left_anti"),
    )


def delete_tags(store: Store, names: DataFrame) -> Store:
    """Delete the tags whose names are listed and every link to them; caches stay as they were."""
    gone = store.tags.join(names.select("name").distinct(), "name", "left_semi")
    gone_ids = bounded_broadcast(gone.select(F.col("id").alias("tag_id")))
    return Store(
        store.records,
        store.tags.join(gone.select("id"), "id", "left_anti"),
        store.record_tags.join(gone_ids, "tag_id", "left_anti"),
    )


def cascade_delete(store: Store, record_ids: DataFrame | None = None,
                   tag_ids: DataFrame | None = None) -> Store:
    """Delete records and/or tags by id (column ``id``), with their links."""
    recs, tags, links = store.records, store.tags, store.record_tags
    if record_ids is not None:
        ids = record_ids.select("id").distinct()
        recs = recs.join(ids, "id", "left_anti")
        links = links.join(ids.withColumnRenamed("id", "record_id"), "record_id", "left_anti")
    if tag_ids is not None:
        ids = tag_ids.select("id").distinct()
        tags = tags.join(ids, "id", "left_anti")
        links = links.join(ids.withColumnRenamed("id", "tag_id"), "tag_id", "left_anti")
    return Store(recs, tags, links)


def linked_names(store: Store) -> DataFrame:
    """Per record id: the set of names its links reach through existing tags."""
    names = bounded_broadcast(store.tags.select(F.col("id").alias("tag_id"), "name"))
    return store.record_tags.join(names, "tag_id").groupBy("record_id").agg(
        F.collect_set("name").alias("linked")
    )


def stale_tag_caches(store: Store) -> DataFrame:
    """Records whose cached tag names differ from the names their links reach."""
    linked = linked_names(store)
    cache = F.array_distinct(F.filter("tags_cache", lambda t: t.isNotNull()))
    links_set = F.coalesce(F.col("linked"), F.array().cast("array<string>"))
    return (
        store.records.join(linked, store.records["id"] == linked["record_id"], "left")
        .select(
            "id",
            "echo_token",
            F.array_sort(F.array_except(cache, links_set)).alias("only_cache"),
            F.array_sort(F.array_except(links_set, cache)).alias("only_links"),
        )
        .where((F.size("only_cache") > 0) | (F.size("only_links") > 0))
    )


def store_stats(store: Store) -> DataFrame:
    """One row describing the size and health of the store."""
    recs, tags, links = store.records, store.tags, store.record_tags
    rec_ids = recs.select(F.col("id").alias("record_id"), F.lit(True).alias("_r")).distinct()
    tag_ids = bounded_broadcast(tags.select(F.col("id").alias("tag_id"), F.lit(True).alias("_t")).distinct())
    one = F.lit(1)
    r = recs.agg(
        F.count(one).alias("records"),
        F.count_distinct("echo_token").alias("distinct_tokens"),
        F.count_if("is_active").alias("active_records"),
        F.avg(F.size("tags_cache").cast("double")).alias("avg_cache_size"),
    )
    t = tags.agg(F.count(one).alias("tags"))
    lk = links.join(rec_ids, "record_id", "left").join(tag_ids, "tag_id", "left").agg(
        F.count(one).alias("links"),
        F.count_if(F.col("_r").isNull() | F.col("_t").isNull()).alias("dangling_links"),
    )
    d = links.select("record_id", "tag_id").distinct().agg(F.count(one).alias("distinct_links"))
    out = r.withColumn("_k", one)
    for part in (t, lk, d):
        out = out.join(part.withColumn("_k", one), "_k")
    return out.select(
        *[F.col(c).cast("bigint").alias(c) for c in
          ("records", "distinct_tokens", "active_records", "tags", "links", "distinct_links",
           "dangling_links")],
        F.col("avg_cache_size").cast("double"),
    )


def orphan_tags(store: Store) -> DataFrame:
    """Tags no link of an existing record points to and no tag cache names."""
    used_ids = store.record_tags.join(
        store.records.select(F.col("id").alias("record_id")), "record_id", "left_semi"
    ).select(F.col("tag_id").alias("id")).distinct()
    cached = store.records.select(F.explode("tags_cache").alias("name")).distinct()
    return (
        store.tags.join(used_ids, "id", "left_anti")
        .join(cached, "name", "left_anti")
        .select(F.col("id").alias("tag_id"), "name")
    )
