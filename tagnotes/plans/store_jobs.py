"""Jobs over the stored tables: search, maintenance and reports.

Each job takes a Spark session and a folder holding ``kb_records``, ``kb_tags``,
``kb_record_tags`` and ``tag_searches`` as Parquet tables. Jobs that change the store write the
changed tables as a new store version below ``spark.checkpoint.dir`` and return them read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagnotes.operators import analytics as A
from tagnotes.operators import maintenance as M
from tagnotes.operators import search as S
from tagnotes.operators import similarity as SIM
from tagnotes.operators import text_search as TS
from tagnotes.operators.mending import mend_searches
from tagnotes.plans.load import load_folder
from tagnotes.plans.load_jobs import stored
from tagnotes.schemas import VIEW_COLUMNS
from tagnotes.session import fresh_folder
from tagnotes.sources import jdbc, postgres, tables
from tagnotes.sources.notes_writer import write_notes
from tagnotes.sources.store import empty_store, filesystem, write_store, write_table
from tagnotes.sources.tables import LoadSettings

# Default search terms of the example searches: the busiest tag and one with a non-ASCII letter.
EXAMPLE_SEARCH = ["inbox", "café"]
INDEX_SEARCH = ["inbox", "café", "inbox"]
ALL_RECORDS_SEARCH = ["inbox"]


def search_view(spark: SparkSession, folder: str) -> DataFrame:
    """Every record with its linked tag names, sorted; ``[NULL]`` when it has none."""
    return S.search_view(stored(spark, folder))


def active_search_view(spark: SparkSession, folder: str) -> DataFrame:
    """The search view of active records, newest first."""
    return S.active_search_view(stored(spark, folder))


def tag_search(spark: SparkSession, folder: str) -> DataFrame:
    """Active records tagged with every example term, newest first."""
    return S.tag_search(stored(spark, folder), EXAMPLE_SEARCH)


def search_all_records(spark: SparkSession, folder: str) -> DataFrame:
    """Records of any state whose linked tags contain every term of the search."""
    return S.search_store(stored(spark, folder), ALL_RECORDS_SEARCH, active_only=False).select(
        "id", "echo_token", "is_active", "created_at", "tags"
    )


def batch_tag_search(spark: SparkSession, folder: str) -> DataFrame:
    """Every logged search answered at once: one row per (search, matching record)."""
    view = S.search_view(stored(spark, folder))
    return S.answer_searches(tables.tag_searches(spark, folder), view)


def postgres_load_bundle(spark: SparkSession, folder: str) -> DataFrame:
    """The lines of a bundle that loads the stored tables into PostgreSQL."""
    out = fresh_folder(spark, "postgres")
    postgres.write_bundle(stored(spark, folder), out)
    return postgres.read_lines(spark, out)


def write_store_as_notes(spark: SparkSession, folder: str) -> DataFrame:
    """The stored records after writing them as note files and loading those into an empty store."""
    out = fresh_folder(spark, "restored")
    write_notes(tables.records(spark, folder), out)
    settings = LoadSettings(run_id=0, run_ts_micros=0, extensions="txt")
    result, _ = load_folder(empty_store(spark), f"{out}/notes", settings, f"{out}/load")
    return result.store.records.drop("id", "created_at")


def search_note_text(spark: SparkSession, folder: str) -> DataFrame:
    """The ten records whose text answers each logged search best."""
    index = TS.build_word_index(tables.records(spark, folder), fresh_folder(spark, "word-index"))
    return TS.rank_records(tables.tag_searches(spark, folder), index)


def client_sql_views(spark: SparkSession, folder: str) -> DataFrame:
    """Both search views, registered under their SQL names and read through SQL."""
    S.register_views(stored(spark, folder))
    columns = ", ".join(VIEW_COLUMNS)
    return spark.sql(" UNION ALL ".join(f"SELECT '{v}' AS view_name, {columns} FROM {v}" for v in S.SQL_VIEWS))


def client_search_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per client: its searches, those without hits, the latest one and its most wanted unknown tag."""
    store = stored(spark, folder)
    clients = tables.read_table(spark, folder, "search_clients")
    return S.client_report(tables.tag_searches(spark, folder), clients, S.search_view(store), store.tags)


def search_hit_counts(spark: SparkSession, folder: str) -> DataFrame:
    """How many records each logged search finds, zero included."""
    view = S.search_view(stored(spark, folder))
    return S.search_hit_counts(tables.tag_searches(spark, folder), view)


def searches_without_hits(spark: SparkSession, folder: str) -> DataFrame:
    """Searches that found nothing, naming their terms that match no stored tag."""
    store = stored(spark, folder)
    return S.searches_without_hits(tables.tag_searches(spark, folder), S.search_view(store), store.tags)


def mend_failed_searches(spark: SparkSession, folder: str) -> DataFrame:
    """Searches that find nothing, with misspelt terms replaced by stored tags and the hits they have then."""
    return mend_searches(tables.tag_searches(spark, folder), stored(spark, folder))


def build_tag_index(spark: SparkSession, folder: str) -> DataFrame:
    """Tag-to-record postings from the tag caches, written clustered by tag."""
    postings = S.build_tag_index(tables.records(spark, folder))
    return S.write_tag_index(postings, fresh_folder(spark, "postings"))


def search_tag_index(spark: SparkSession, folder: str) -> DataFrame:
    """An all-of-these-tags search answered from the postings of the tag caches."""
    recs = tables.records(spark, folder)
    postings = S.write_tag_index(S.build_tag_index(recs), fresh_folder(spark, "postings"))
    return S.search_tag_index(recs, postings, INDEX_SEARCH).select(
        "id", "echo_token", "is_active", "created_at", "tags_cache"
    )


def check_integrity(spark: SparkSession, folder: str) -> DataFrame:
    """Duplicate keys and dangling links of the stored tables."""
    return M.check_integrity(stored(spark, folder))


def repair_store(spark: SparkSession, folder: str) -> DataFrame:
    """Repaired store written as a new version; returns its links."""
    fixed = write_store(M.repair_store(stored(spark, folder)), fresh_folder(spark, "repaired"))
    return fixed.record_tags


def purge_inactive_records(spark: SparkSession, folder: str) -> DataFrame:
    """Store without inactive records and their links, written as a new version; returns links."""
    out = write_store(M.purge_inactive(stored(spark, folder)), fresh_folder(spark, "purged"))
    return out.record_tags


def delete_tags_cascade(spark: SparkSession, folder: str) -> DataFrame:
    """Delete the tag ``inbox`` and every tag whose name has a non-ASCII character, with links.

    Record caches are left as they were. Returns the remaining links of the written version.
    """
    store = stored(spark, folder)
    names = store.tags.where((F.col("name") == "inbox") | F.col("name").rlike(r"[^\x00-\x7F]"))
    out = write_store(M.delete_tags(store, names), fresh_folder(spark, "tags-deleted"))
    return out.record_tags


def stale_tag_caches(spark: SparkSession, folder: str) -> DataFrame:
    """Records whose tag cache and links disagree."""
    return M.stale_tag_caches(stored(spark, folder))


def store_stats(spark: SparkSession, folder: str) -> DataFrame:
    """One row of store size and health figures."""
    return M.store_stats(stored(spark, folder))


def orphan_tags(spark: SparkSession, folder: str) -> DataFrame:
    """Tags that no existing record links to or caches."""
    return M.orphan_tags(stored(spark, folder))


def tag_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per tag: linked records and linked active records."""
    return A.tag_counts(stored(spark, folder))


def tag_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Co-occurrence counts of tag pairs on active records."""
    return A.tag_pairs(stored(spark, folder))


def tag_lift(spark: SparkSession, folder: str) -> DataFrame:
    """Tag pairs on active records with their co-occurrence lift."""
    return A.tag_lift(stored(spark, folder))


def untagged_records(spark: SparkSession, folder: str) -> DataFrame:
    """Records without any usable tag link."""
    return A.untagged_records(stored(spark, folder))


def latest_notes_per_tag(spark: SparkSession, folder: str) -> DataFrame:
    """The five newest active records of every tag."""
    return A.latest_per_tag(S.search_view(stored(spark, folder)), 5)


def resource_index(spark: SparkSession, folder: str) -> DataFrame:
    """Web links cited by stored records, by host."""
    return A.resource_index(tables.records(spark, folder))


def rebase_timestamps(spark: SparkSession, folder: str) -> DataFrame:
    """Stored creation times moved to the first date their resources name."""
    return A.rebase_to_resource_dates(tables.records(spark, folder))


def records_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Records per creation month, active and inactive."""
    return A.records_by_month(tables.records(spark, folder))


def popular_search_terms(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty most requested search terms and whether a tag of that name exists."""
    return A.popular_terms_found(tables.tag_searches(spark, folder), tables.tags(spark, folder), 20)


def approx_top_search_terms(spark: SparkSession, folder: str) -> DataFrame:
    """The most requested search terms, up to twenty, with their request counts.

    Counts are exact: a grouped count combines map-side and costs one small shuffle, so no
    sketch error is needed to stay within the allowed bound.
    """
    return A.popular_terms(tables.tag_searches(spark, folder), 20).select("rank", "term", "requests")


def write_and_reload_store(spark: SparkSession, folder: str) -> DataFrame:
    """Write the stored tables as one version and read them back with the fixed schemas."""
    return write_store(stored(spark, folder), fresh_folder(spark, "store")).records


def publish_search_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Write the active search view to a new folder, publish it when complete, read it back."""
    target = fresh_folder(spark, "snapshot")
    snap = write_table(S.search_view(stored(spark, folder)).where("is_active"), f"{target}/view")
    fs, marker = filesystem(spark, f"{target}/view/_PUBLISHED")
    fs.create(marker, True).close()
    return snap



def near_duplicate_records(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of stored records whose body word sets are at least 80% alike (Jaccard)."""
    return SIM.near_duplicates(tables.records(spark, folder), 0.8)


def suggest_tags(spark: SparkSession, folder: str) -> DataFrame:
    """Up to three tag suggestions for every untagged record, learned from tagged records."""
    return SIM.suggest_tags(stored(spark, folder), 3)


def export_store_jdbc(spark: SparkSession, folder: str) -> DataFrame:
    """Deliver the store to a relational database and return the target's records afterwards.

    The target here is an embedded in-memory Derby database living in this process; a real
    deployment passes its own JDBC URL and properties to ``jdbc.export_store``.
    """
    name = fresh_folder(spark, "derby").rsplit("/", 1)[-1].replace("-", "_")
    url = f"jdbc:derby:memory:{name};create=true"
    props = {"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"}
    jdbc.ensure_target(spark, url, props)
    jdbc.export_store(stored(spark, folder), url, props)
    return jdbc.read_records(spark, url, props)


# Reference SQL (DuckDB, over the input tables registered as views under their names) for the
# jobs whose result plain SQL states directly; the tests compare each job with its query.

STORE_STATS_SQL = """
SELECT (SELECT count(*) FROM kb_records)::BIGINT AS records,
       (SELECT count(DISTINCT echo_token) FROM kb_records)::BIGINT AS distinct_tokens,
       (SELECT count(*) FROM kb_records WHERE is_active)::BIGINT AS active_records,
       (SELECT count(*) FROM kb_tags)::BIGINT AS tags,
       (SELECT count(*) FROM kb_record_tags)::BIGINT AS links,
       (SELECT count(*) FROM (SELECT DISTINCT record_id, tag_id FROM kb_record_tags))::BIGINT
           AS distinct_links,
       (SELECT count(*) FROM kb_record_tags l
         WHERE NOT EXISTS (SELECT 1 FROM kb_records r WHERE r.id = l.record_id)
            OR NOT EXISTS (SELECT 1 FROM kb_tags g WHERE g.id = l.tag_id))::BIGINT AS dangling_links,
       (SELECT avg(len(tags_cache)) FROM kb_records)::DOUBLE AS avg_cache_size
"""

RECORDS_BY_MONTH_SQL = """
SELECT CAST(date_trunc('month', created_at AT TIME ZONE 'UTC') AS DATE) AS month,
       count(*)::BIGINT AS records,
       (count(*) FILTER (WHERE is_active))::BIGINT AS active,
       (count(*) FILTER (WHERE NOT is_active))::BIGINT AS inactive
FROM kb_records GROUP BY 1
"""

TAG_COUNTS_SQL = """
SELECT g.id::BIGINT AS tag_id, g.name,
       count(DISTINCT r.id)::BIGINT AS records,
       (count(DISTINCT r.id) FILTER (WHERE r.is_active))::BIGINT AS active_records
FROM kb_tags g
LEFT JOIN kb_record_tags l ON l.tag_id = g.id
LEFT JOIN kb_records r ON r.id = l.record_id
GROUP BY g.id, g.name
"""

ORPHAN_TAGS_SQL = """
SELECT g.id::BIGINT AS tag_id, g.name FROM kb_tags g
WHERE NOT EXISTS (SELECT 1 FROM kb_record_tags l JOIN kb_records r ON r.id = l.record_id
                  WHERE l.tag_id = g.id)
  AND NOT EXISTS (SELECT 1 FROM (SELECT unnest(tags_cache) AS name FROM kb_records) c
                  WHERE c.name = g.name)
"""

UNTAGGED_RECORDS_SQL = """
SELECT r.id, r.echo_token, r.is_active, len(r.tags_cache)::INTEGER AS cache_size
FROM kb_records r
WHERE NOT EXISTS (SELECT 1 FROM kb_record_tags l JOIN kb_tags g ON g.id = l.tag_id
                  WHERE l.record_id = r.id)
"""

CHECK_INTEGRITY_SQL = """
SELECT 'records' AS table_name, 'duplicate_id' AS rule, CAST(id AS VARCHAR) AS key,
       count(*)::BIGINT AS row_count FROM kb_records GROUP BY id HAVING count(*) > 1
UNION ALL
SELECT 'records', 'duplicate_token', echo_token, count(*)::BIGINT
FROM kb_records GROUP BY echo_token HAVING count(*) > 1
UNION ALL
SELECT 'tags', 'duplicate_id', CAST(id AS VARCHAR), count(*)::BIGINT
FROM kb_tags GROUP BY id HAVING count(*) > 1
UNION ALL
SELECT 'tags', 'duplicate_name', name, count(*)::BIGINT FROM kb_tags GROUP BY name HAVING count(*) > 1
UNION ALL
SELECT 'record_tags', 'duplicate_link', CAST(record_id AS VARCHAR) || ':' || CAST(tag_id AS VARCHAR),
       count(*)::BIGINT
FROM kb_record_tags GROUP BY record_id, tag_id HAVING count(*) > 1
UNION ALL
SELECT 'record_tags', 'missing_record', CAST(record_id AS VARCHAR) || ':' || CAST(tag_id AS VARCHAR),
       count(*)::BIGINT
FROM kb_record_tags l WHERE NOT EXISTS (SELECT 1 FROM kb_records r WHERE r.id = l.record_id)
GROUP BY record_id, tag_id
UNION ALL
SELECT 'record_tags', 'missing_tag', CAST(record_id AS VARCHAR) || ':' || CAST(tag_id AS VARCHAR),
       count(*)::BIGINT
FROM kb_record_tags l WHERE NOT EXISTS (SELECT 1 FROM kb_tags g WHERE g.id = l.tag_id)
GROUP BY record_id, tag_id
UNION ALL
SELECT 'records', 'token_too_long', echo_token, count(*)::BIGINT
FROM kb_records WHERE length(echo_token) > 64 GROUP BY echo_token
UNION ALL
SELECT 'tags', 'name_too_long', name, count(*)::BIGINT
FROM kb_tags WHERE length(name) > 128 GROUP BY name
"""

POPULAR_SEARCH_TERMS_SQL = """
WITH t AS (SELECT DISTINCT search_id, unnest(wanted) AS term FROM tag_searches),
     c AS (SELECT term, count(*)::BIGINT AS requests FROM t WHERE term IS NOT NULL GROUP BY term),
     ranked AS (SELECT CAST(row_number() OVER (ORDER BY requests DESC, term) AS INTEGER) AS rank,
                       term, requests FROM c)
SELECT rank, term, requests,
       EXISTS (SELECT 1 FROM kb_tags g WHERE g.name = ranked.term) AS found
FROM ranked WHERE rank <= 20
"""

RESOURCE_INDEX_SQL = """
SELECT record_id, position, lower(regexp_extract(url, '^https?://([^/?#]*)', 1)) AS host, url
FROM (SELECT id AS record_id, unnest(resources) AS url,
             CAST(unnest(generate_series(1, len(resources))) AS INTEGER) AS position
      FROM kb_records)
WHERE url LIKE 'http://%' OR url LIKE 'https://%'
"""

PURGE_INACTIVE_RECORDS_SQL = """
SELECT l.record_id, l.tag_id FROM kb_record_tags l
WHERE NOT EXISTS (SELECT 1 FROM kb_records r WHERE r.id = l.record_id AND NOT r.is_active)
"""

REPAIR_STORE_SQL = """
WITH kept AS (SELECT r.id FROM kb_records r
              WHERE r.id = (SELECT max(r2.id) FROM kb_records r2 WHERE r2.echo_token = r.echo_token))
SELECT DISTINCT l.record_id, l.tag_id FROM kb_record_tags l
WHERE l.record_id IN (SELECT id FROM kept) AND l.tag_id IN (SELECT id FROM kb_tags)
"""

BUILD_TAG_INDEX_SQL = """
SELECT DISTINCT tag, record_id
FROM (SELECT unnest(tags_cache) AS tag, id AS record_id FROM kb_records)
WHERE tag IS NOT NULL
"""

TAG_LIFT_SQL = """
WITH act AS (SELECT DISTINCT id AS record_id FROM kb_records WHERE is_active),
s AS (SELECT DISTINCT l.record_id, g.name
      FROM kb_record_tags l
      JOIN kb_tags g ON g.id = l.tag_id
      JOIN act ON act.record_id = l.record_id),
t AS (SELECT name, count(*) AS n FROM s GROUP BY name),
p AS (SELECT a.name AS tag_a, b.name AS tag_b, count(*) AS records
      FROM s a JOIN s b ON a.record_id = b.record_id AND a.name < b.name
      GROUP BY 1, 2)
SELECT p.tag_a, p.tag_b, p.records::BIGINT AS records,
       ta.n::BIGINT AS records_a, tb.n::BIGINT AS records_b,
       round(p.records::DOUBLE * (SELECT count(*) FROM act) / (ta.n::DOUBLE * tb.n), 6) AS lift
FROM p JOIN t ta ON ta.name = p.tag_a JOIN t tb ON tb.name = p.tag_b
"""

TAG_PAIRS_SQL = """
WITH s AS (SELECT DISTINCT l.record_id, g.name
           FROM kb_record_tags l
           JOIN kb_tags g ON g.id = l.tag_id
           JOIN kb_records r ON r.id = l.record_id
           WHERE r.is_active)
SELECT a.name AS tag_a, b.name AS tag_b, count(DISTINCT a.record_id)::BIGINT AS records
FROM s a JOIN s b ON a.record_id = b.record_id AND a.name < b.name
GROUP BY 1, 2
"""
