"""Search views over the store and "has all of these tags" searches.

The views aggregate the links first (links joined to tag names, grouped by record) and only then
join the records, so record bodies never pass through the aggregation. A record without a usable
link gets the tag array ``[NULL]``, not ``[]``: the view is a left join that feeds one null name
into the aggregate. Tags sort by code point. Terms are compared exactly, with no case folding.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagnotes.operators.joins import bounded_broadcast, replicate, salt_buckets, salt_column
from tagnotes.schemas import VIEW_COLUMNS
from tagnotes.sources.store import Store


def null_tags():
    """The tag array of a record without usable links: one null name."""
    return F.array(F.lit(None).cast("string"))


def tag_names(store: Store) -> DataFrame:
    """(record_id, name) for every link whose tag exists; repeated links repeat their name."""
    names = bounded_broadcast(store.tags.select(F.col("id").alias("tag_id"), "name"))
    return store.record_tags.join(names, "tag_id").select("record_id", "name")


def search_view(store: Store) -> DataFrame:
    """Every record with the sorted names of its linked tags (``[NULL]`` when none)."""
    per_record = tag_names(store).groupBy("record_id").agg(
        F.array_sort(F.collect_list("name")).alias("tags")
    )
    return store.records.join(
        per_record, store.records["id"] == per_record["record_id"], "left"
    ).select(
        *[c for c in VIEW_COLUMNS if c != "tags"],
        F.coalesce(F.col("tags"), null_tags()).alias("tags"),
    )


def active_search_view(store: Store) -> DataFrame:
    """The view restricted to active records, newest first, ties by id."""
    return search_view(store).where("is_active").orderBy(F.desc("created_at"), F.asc("id"))


SQL_VIEWS = ("v_kb_search", "v_active_kb_search")


def register_views(store: Store) -> None:
    """Make both views available to ``spark.sql`` under the names in ``SQL_VIEWS``."""
    for name, view in zip(SQL_VIEWS, (search_view(store), active_search_view(store))):
        view.createOrReplaceTempView(name)


def contains_all(tags: Column, wanted: list[str | None]) -> Column:
    """True when ``tags`` holds every wanted term; an empty list matches, a null term never does."""
    if any(t is None for t in wanted):
        return F.lit(False)
    cond = F.lit(True)
    for term in dict.fromkeys(wanted):
        cond = cond & F.coalesce(F.array_contains(tags, F.lit(term)), F.lit(False))
    return cond


def search_by_tags(view: DataFrame, wanted: list[str | None]) -> DataFrame:
    """Rows of a view whose tags contain every wanted term."""
    return view.where(contains_all(F.col("tags"), wanted))


def holders_of_all(store: Store, terms: list[str]) -> DataFrame:
    """``record_id`` of every record linked to a tag of each of the (distinct, non-null) terms.

    The work starts from the few tag rows whose names are wanted, so it grows with the links of
    those tags, not with the whole store.
    """
    wanted_tags = store.tags.where(F.col("name").isin(terms)).select(
        F.col("id").alias("tag_id"), "name"
    )
    return (
        store.record_tags.join(wanted_tags, "tag_id")
        .groupBy("record_id")
        .agg(F.count_distinct("name").alias("_n"))
        .where(F.col("_n") == len(terms))
        .select("record_id")
    )


def search_store(store: Store, wanted: list[str | None], active_only: bool) -> DataFrame:
    """Rows of the search view (of active records when ``active_only``) that have every wanted
    term; only matching records have their tag arrays built."""
    records = store.records.where("is_active") if active_only else store.records
    terms = list(dict.fromkeys(wanted))
    if terms and all(t is not None for t in terms):
        hits = holders_of_all(store, terms)
        store = Store(
            records.join(hits, records["id"] == hits["record_id"], "left_semi"),
            store.tags,
            store.record_tags.join(hits, "record_id", "left_semi"),
        )
    else:
        store = Store(records, store.tags, store.record_tags)
    return search_by_tags(search_view(store), wanted)


def tag_search(store: Store, wanted: list[str | None]) -> DataFrame:
    """Active records carrying all wanted tags, newest first."""
    return search_store(store, wanted, active_only=True).orderBy(F.desc("created_at"), F.asc("id"))


def build_tag_index(records: DataFrame) -> DataFrame:
    """Postings ``(tag, record_id)`` from the records' tag caches, one row per distinct pair."""
    return records.select(
        F.explode(F.array_distinct("tags_cache")).alias("tag"), F.col("id").alias("record_id")
    ).where(F.col("tag").isNotNull()).distinct()


def write_tag_index(postings: DataFrame, path: str) -> DataFrame:
    """Write the postings clustered by tag, so a search on a few tags reads few row groups."""
    spark = postings.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    postings.repartitionByRange(parts, "tag").sortWithinPartitions("tag", "record_id").write.parquet(path)
    return spark.read.parquet(path)


def search_tag_index(records: DataFrame, postings: DataFrame, wanted: list[str | None]) -> DataFrame:
    """Records that have a posting for every distinct wanted term (inactive ones included)."""
    if any(t is None for t in wanted):
        return records.limit(0)
    terms = list(dict.fromkeys(wanted))
    if not terms:
        return records
    hits = (
        postings.where(F.col("tag").isin(terms))
        .groupBy("record_id")
        .agg(F.count(F.lit(1)).alias("_n"))
        .where(F.col("_n") == len(terms))
    )
    return records.join(hits, records["id"] == hits["record_id"], "left_semi")


def _search_terms(searches: DataFrame) -> DataFrame:
    """Per search: distinct non-null terms, their number, and whether a null term occurs."""
    return searches.select(
        "search_id",
        "active_only",
        F.array_distinct(F.filter("wanted", lambda t: t.isNotNull())).alias("terms"),
        F.exists("wanted", lambda t: t.isNull()).alias("has_null_term"),
    ).withColumn("n_terms", F.size("terms"))


def _view_tags(view: DataFrame) -> DataFrame:
    return view.select(
        F.col("id").alias("record_id"), "echo_token", "created_at", "is_active", "tags"
    )


def matches(tags: Column, is_active: Column) -> Column:
    """Whether a search (``terms``, ``active_only``) finds a record in this state."""
    return F.forall("terms", lambda t: F.coalesce(F.array_contains(tags, t), F.lit(False))) & (
        ~F.col("active_only") | is_active)


def pair_searches(searches: DataFrame, records: DataFrame, tags: Column, scopes: Column) -> DataFrame:
    """Searches paired with the records they may find: search_id, terms, active_only and the columns of ``records``.

    ``tags`` are the terms that can lead to a record. A search without terms meets a record for whose
    array ``scopes`` holds its ``active_only``. The caller checks each pair with ``matches``.

    Searches with terms find records through their rarest term only, so a common term never multiplies
    the work. Postings carry the record's columns, so pairs are checked where they arise and are never
    shuffled: what is shuffled grows with the tables, not with the answers. Postings of hot terms (above
    a share of all postings) are spread over salt buckets and the searches that use them are copied to
    every bucket, so a term held by a tenth of all records still spreads over every task. Searches
    without terms match every eligible record; that product is the answer itself, and it is spread over
    salt buckets too.
    """
    columns = records.columns
    terms = _search_terms(searches).where(~F.col("has_null_term"))
    names = records.select(F.explode(F.array_distinct(tags)).alias("term")).where(F.col("term").isNotNull())
    freq = names.groupBy("term").agg(F.count(F.lit(1)).alias("freq"))
    buckets = salt_buckets(searches)
    total = names.count()
    hot = bounded_broadcast(
        freq.where(F.col("freq") > F.lit(max(1, total // (4 * buckets)))).select(
            "term", F.lit(True).alias("hot")
        )
    )
    with_terms = terms.where(F.col("n_terms") > 0)
    pivots = (
        with_terms.select("search_id", F.explode("terms").alias("term"))
        .join(freq, "term", "left")
        .groupBy("search_id")
        .agg(F.min_by("term", F.coalesce("freq", F.lit(0))).alias("pivot"),
             F.min(F.coalesce("freq", F.lit(0))).alias("pivot_freq"))
        .where(F.col("pivot_freq") > 0)
        .join(with_terms, "search_id")
    )
    pivot_side = pivots.join(hot, pivots["pivot"] == hot["term"], "left").select(
        "search_id", "pivot", "terms", "active_only", F.coalesce("hot", F.lit(False)).alias("hot")
    )
    pivot_side = replicate(pivot_side.where("hot"), buckets).unionByName(
        pivot_side.where(~F.col("hot")).withColumn("_salt", F.lit(0))
    )
    postings = (
        records.select(*columns, F.explode(F.array_distinct(tags)).alias("pivot")).join(
            hot.withColumnRenamed("term", "pivot"), "pivot", "left")
        .withColumn("_salt", F.when(F.col("hot"), salt_column(F.col("record_id"), buckets)).otherwise(0))
        .repartition(buckets, "pivot", "_salt")  # few postings can have many answers, so they keep all tasks
    )
    found = pivot_side.drop("hot").join(postings, ["pivot", "_salt"]).select(
        "search_id", "terms", "active_only", *columns)

    empty = terms.where(F.col("n_terms") == 0).select("search_id", "terms", "active_only")
    scoped = records.select(*columns, F.explode(scopes).alias("active_only"),
                            salt_column(F.col("record_id"), buckets).alias("_salt")
                            ).repartition(buckets, "active_only", "_salt")
    everything = replicate(empty, buckets).join(scoped, ["active_only", "_salt"]).select(
        "search_id", "terms", "active_only", *columns)
    return found.unionByName(everything)


def answer_searches(searches: DataFrame, view: DataFrame) -> DataFrame:
    """Answer many tag searches at once: one row per (search, matching record)."""
    scopes = F.when(F.col("is_active"), F.array(F.lit(False), F.lit(True))).otherwise(F.array(F.lit(False)))
    return pair_searches(searches, _view_tags(view), F.col("tags"), scopes).where(
        matches(F.col("tags"), F.col("is_active"))).select("search_id", "record_id", "echo_token", "created_at")


def search_hit_counts(searches: DataFrame, view: DataFrame) -> DataFrame:
    """Hits per search, zero included, with the number of distinct terms and a null-term flag.

    Searches for the same terms are answered once, whatever the order of the terms. Searches without
    terms are counted from the number of eligible records, without building their (search x record)
    product.
    """
    terms = _search_terms(searches)
    recs = _view_tags(view)
    totals = recs.agg(
        F.count(F.lit(1)).alias("n_all"), F.count_if("is_active").alias("n_active")
    ).withColumn("_k", F.lit(1))
    asked = terms.where("n_terms > 0 and not has_null_term").select(
        "search_id", F.array_sort("terms").alias("wanted"), F.coalesce("active_only", F.lit(True)).alias("active_only")
    )
    different = asked.groupBy("wanted", "active_only").agg(F.min("search_id").alias("search_id"))
    found = answer_searches(different, view).groupBy("search_id").agg(F.count(F.lit(1)).alias("_hits"))
    counted = asked.join(
        different.join(found, "search_id").drop("search_id"), ["wanted", "active_only"]
    ).groupBy("search_id").agg(F.sum("_hits").alias("_hits"))
    return (
        terms.join(counted, "search_id", "left")
        .withColumn("_k", F.lit(1))
        .join(totals, "_k")
        .select(
            "search_id",
            F.when(F.col("has_null_term"), F.lit(0))
            .when(F.col("n_terms") == 0,
                  F.when(F.col("active_only"), F.col("n_active")).otherwise(F.col("n_all")))
            .otherwise(F.coalesce("_hits", F.lit(0))).cast("bigint").alias("hits"),
            F.col("n_terms").cast("int").alias("distinct_terms"),
            "has_null_term",
        )
    )


def searches_without_hits(searches: DataFrame, view: DataFrame, tags: DataFrame) -> DataFrame:
    """Searches that found nothing, with their terms that name no stored tag."""
    counts = search_hit_counts(searches, view).where(F.col("hits") == 0)
    names = bounded_broadcast(tags.select("name").distinct().withColumn("_known", F.lit(True)))
    missed = searches.join(counts.select("search_id", "has_null_term"), "search_id")
    unknown = (
        missed.select("search_id", F.explode(F.array_distinct(F.filter("wanted", lambda t: t.isNotNull()))).alias("term"))
        .join(names, F.col("term") == F.col("name"), "left")
        .where(F.col("_known").isNull())
        .groupBy("search_id")
        .agg(F.array_sort(F.collect_list("term")).alias("unknown_terms"))
    )
    return missed.join(unknown, "search_id", "left").select(
        "search_id",
        "asked_at",
        F.coalesce("unknown_terms", F.array().cast("array<string>")).alias("unknown_terms"),
        "has_null_term",
    )


def client_report(searches: DataFrame, clients: DataFrame, view: DataFrame, tags: DataFrame) -> DataFrame:
    """Per client: searches, searches without hits, the latest search and the most wanted unknown term.

    ``clients`` names the client of a search_id. Searches without one belong to the null client. A
    search counts a term once; of equally wanted unknown terms the first in code point order is named.
    """
    owned = searches.join(clients.select("search_id", "client"), "search_id", "left")
    hits = search_hit_counts(searches, view).select("search_id", "hits")
    totals = owned.join(hits, "search_id").groupBy("client").agg(
        F.count(F.lit(1)).alias("searches"),
        F.count_if(F.col("hits") == 0).alias("without_hits"),
        F.max("asked_at").alias("last_asked_at"),
    )
    unknown = (
        owned.select("client", F.explode(F.array_distinct(F.filter("wanted", lambda t: t.isNotNull()))).alias("term"))
        .groupBy("client", "term").agg(F.count(F.lit(1)).alias("n"))
        .join(tags, F.col("term") == F.col("name"), "left_anti")
        .groupBy(F.col("client").alias("_client"))
        .agg(F.min(F.struct((-F.col("n")).alias("n"), "term"))["term"].alias("unknown_term"))
    )
    return totals.join(unknown, F.col("client").eqNullSafe(F.col("_client")), "left").drop("_client")


def top_per_group(df: DataFrame, group: str, order: list[Column], k: int) -> DataFrame:
    """The first ``k`` rows per group in ``order``, with ``rank`` 1..k.

    A ``row_number`` window under a ``<= k`` filter plans as a group limit that runs before the
    shuffle as well, so a hot group reaches its final task already cut to ``k`` rows per input
    partition.
    """
    w = Window.partitionBy(group).orderBy(*order)
    return df.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
