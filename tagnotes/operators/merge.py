"""Merging accepted entry versions into the stored tables.

A load applies its accepted versions one after another in load order (by default ``path`` then
``block_pos``). The result of that sequence has a closed form per token, so it is computed with
one grouped aggregation instead of a loop:

* the payload (summary, content, resources, tags, active flag) is that of the last version;
* ``created_at`` starts at the stored value, or at the run's time for a new token, and is moved to
  the date of the last *re-dating* version, keeping the time of day. A version re-dates when it
  has a resource date and the token was already present: stored, or inserted by an earlier
  version. So the version that inserts a token never re-dates it;
* a new token's id is the greatest stored id plus its rank among the new tokens.

Aggregating per token first shrinks a hot token (one edited in thousands of files) to a single
row before any shuffle of payloads, because ``max_by``/``min``/``max`` combine map-side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagnotes.functions.dates import rebase
from tagnotes.operators.ids import number_after_max, rank_rows

DEFAULT_ORDER = ("path", "block_pos")
PAYLOAD = ("summary", "content", "resources", "tags", "is_active")


def _seq(order: tuple[str, ...]) -> Column:
    return F.struct(*[F.col(c) for c in order])


def token_history(accepted: DataFrame, order: tuple[str, ...] = DEFAULT_ORDER,
                  insert_ts: str | None = None) -> DataFrame:
    """Per token: last payload, first position, last dated version and last explicit flag.

    ``insert_ts`` names a column whose value at the first version becomes a new token's
    creation time (a stream loads each file with its own time); otherwise the run time is used.
    """
    seq = _seq(order)
    aggs = [
        F.max_by(F.struct(*[F.col(c) for c in PAYLOAD]), seq).alias("latest"),
        F.max(seq).alias("last_seq"),
        F.min(seq).alias("first_seq"),
        F.max(F.when(F.col("resource_date").isNotNull(),
                     F.struct(seq.alias("seq"), F.col("resource_date").alias("day")))).alias("last_dated"),
        F.max(F.when(F.col("is_active_given"),
                     F.struct(seq.alias("seq"), F.col("is_active").alias("flag")))).alias("last_flag"),
    ]
    if insert_ts:
        aggs.append(F.min_by(F.col(insert_ts), seq).alias("insert_ts"))
    return accepted.groupBy("echo_token").agg(*aggs)


def join_histories(histories: DataFrame) -> DataFrame:
    """One history per token from those of several sets of versions, whatever order they came in.

    Every part of a history is a greatest or least value, so this equals the history of all versions
    together, and no version is read again.
    """
    return histories.groupBy("echo_token").agg(
        F.max_by("latest", "last_seq").alias("latest"), F.max("last_seq").alias("last_seq"),
        F.min_by("insert_ts", "first_seq").alias("insert_ts"), F.min("first_seq").alias("first_seq"),
        F.max("last_dated").alias("last_dated"), F.max("last_flag").alias("last_flag"))


def classify_changes(accepted: DataFrame, records: DataFrame,
                     order: tuple[str, ...] = DEFAULT_ORDER) -> DataFrame:
    """Label each accepted version ``insert``, ``update`` or ``update_redated``.

    A version's token is present when it is stored or an earlier version has it. Only the first version
    of a token can find it absent, so one row per token is joined, by the place of that version. A token
    that stands in many files is therefore spread like any other.
    """
    stored = records.select("echo_token").distinct().withColumn("_stored", F.lit(True))
    firsts = accepted.groupBy("echo_token").agg(F.min(_seq(order)).alias("_first")).join(stored, "echo_token", "left").select(
        *[F.col(f"_first.{c}").alias(c) for c in order], F.coalesce("_stored", F.lit(False)).alias("_present"))
    action = (
        F.when(~F.coalesce("_present", F.lit(True)), "insert")
        .when(F.col("resource_date").isNotNull(), "update_redated")
        .otherwise("update")
    )
    return accepted.join(firsts, list(order), "left").select(
        "path",
        "block_pos",
        "echo_token",
        action.alias("action"),
        F.when(action == "update_redated", F.col("resource_date")).alias("applied_date"),
    )


def merge_records(records: DataFrame, accepted: DataFrame, run_ts: Column,
                  keep_active_when_omitted: bool = False,
                  order: tuple[str, ...] = DEFAULT_ORDER,
                  insert_ts: str | None = None,
                  id_order: tuple[str, ...] = ("echo_token",)) -> DataFrame:
    """Upsert accepted versions into the records by token.

    Untouched rows pass unchanged; every stored row of a touched token (a token may sit on
    several rows) takes the new payload and keeps its id. With ``keep_active_when_omitted`` the
    active flag is the last explicit one of the load, else the stored flag (true for new tokens).
    ``id_order`` orders new tokens for id assignment; the columns ``_ins_time`` and ``_ins_path``
    are available there (time and path of the inserting version) for loads made of many files.
    """
    hist = token_history(accepted, order, insert_ts)
    return apply_history(records, hist, run_ts, keep_active_when_omitted, order, insert_ts, id_order)


def apply_history(records: DataFrame, hist: DataFrame, run_ts: Column, keep_active_when_omitted: bool = False,
                  order: tuple[str, ...] = DEFAULT_ORDER, insert_ts: str | None = None,
                  id_order: tuple[str, ...] = ("echo_token",)) -> DataFrame:
    """As ``merge_records``, for versions that are already summed up per token."""
    latest = F.col("latest")

    def active(stored_flag: Column) -> Column:
        if keep_active_when_omitted:
            return F.coalesce(F.col("last_flag.flag"), stored_flag)
        return latest["is_active"]

    # Only the keys of new tokens are numbered. Texts then meet their records in a single join.
    fresh = hist.join(records.select("echo_token"), "echo_token", "left_anti").select(
        "echo_token",
        *([F.col("first_seq")[order[0]].alias("_ins_time"),
           F.col("first_seq")[order[1]].alias("_ins_path")] if len(order) > 2 else []),
    )
    numbered = number_after_max(rank_rows(fresh, list(id_order), "_rank"), records).select("id", "echo_token")
    rows = records.select(
        "id", "echo_token", "summary", "content", "resources", "created_at", "tags_cache", "is_active", F.lit(False).alias("_new"),
    ).unionByName(numbered.withColumn("_new", F.lit(True)), allowMissingColumns=True)

    touched, new = latest.isNotNull(), F.col("_new")
    base_ts = F.col("insert_ts") if insert_ts else run_ts
    redate = F.when(F.col("last_dated.seq") > F.col("first_seq"), F.col("last_dated.day"))
    return rows.join(hist, "echo_token", "left").select(
        "id",
        "echo_token",
        *[F.when(touched, latest[c]).otherwise(F.col(c)).alias(c)
          for c in ("summary", "content", "resources")],
        F.when(new, rebase(base_ts, redate)).when(touched, rebase(F.col("created_at"), F.col("last_dated.day")))
        .otherwise(F.col("created_at")).alias("created_at"),
        F.when(touched, latest["tags"]).otherwise(F.col("tags_cache")).alias("tags_cache"),
        F.when(touched, active(new | F.col("is_active"))).otherwise(F.col("is_active")).alias("is_active"),
    )


def merge_tags(tags: DataFrame, accepted: DataFrame,
               name_order: tuple[str, ...] = ("name",),
               order: tuple[str, ...] = DEFAULT_ORDER) -> DataFrame:
    """Add every tag name of every accepted version (superseded ones too); keep existing ids.

    New ids follow the greatest stored id in ``name_order`` (code point order of the name by
    default; ``_first`` holds the load position where a name first appears).
    """
    return add_tags(tags, first_uses(accepted, order), name_order)


def first_uses(accepted: DataFrame, order: tuple[str, ...] = DEFAULT_ORDER) -> DataFrame:
    """Every tag name of the versions, with the load position where it first appears."""
    return accepted.select(_seq(order).alias("_seq"), F.explode("tags").alias("name")).groupBy("name").agg(
        F.min("_seq").alias("_first"))


def add_tags(tags: DataFrame, uses: DataFrame, name_order: tuple[str, ...] = ("name",)) -> DataFrame:
    """As ``merge_tags``, for names that are already listed once each."""
    fresh = uses.join(tags.select("name"), "name", "left_anti")
    numbered = number_after_max(rank_rows(fresh, list(name_order), "_rank"), tags).select("id", "name")
    return tags.select("id", "name").unionByName(numbered)


def touched_tokens(accepted: DataFrame) -> DataFrame:
    """Distinct tokens a load writes."""
    return accepted.select("echo_token").distinct()


def replace_links(record_tags: DataFrame, merged_records: DataFrame, touched: DataFrame,
                  tags: DataFrame) -> DataFrame:
    """Replace all links of every touched record by one link per distinct name of its cache.

    Links of untouched records pass unchanged, repeated or dangling ones included. The join to
    the tag table is left to adaptive execution, which broadcasts it when its runtime size is
    small and otherwise splits skewed partitions (a tag on a tenth of all links).
    """
    rewritten = merged_records.join(touched, "echo_token", "left_semi").select(
        F.col("id").alias("record_id"), "tags_cache"
    )
    kept = record_tags.join(rewritten.select("record_id"), "record_id", "left_anti")
    by_name = tags.select(F.col("id").alias("tag_id"), "name")
    added = (
        rewritten.select("record_id", F.explode(F.array_distinct("tags_cache")).alias("name"))
        .join(by_name, "name")
        .select("record_id", "tag_id")
    )
    return kept.select("record_id", "tag_id").unionByName(added)
