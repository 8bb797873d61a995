"""Jobs over the vault's files: listing, decoding, cutting, checking and per-file reports.

Each job takes a Spark session and a folder holding ``note_files`` and ``load_runs``. Jobs that
describe a load use the first configured load's settings; jobs that describe the note format on
its own use the standard selection (suffixes md and txt, folder ``logs`` excluded, hidden names
skipped).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagnotes.functions import text as T
from tagnotes.functions.dates import parse_resource_date
from tagnotes.operators import extract as X
from tagnotes.operators import validate as V
from tagnotes.operators.ids import rank_rows
from tagnotes.operators.revisions import revision_diff
from tagnotes.plans.load import judged_blocks
from tagnotes.session import fresh_folder
from tagnotes.sources import files as FS
from tagnotes.sources import tables
from tagnotes.sources.store import write_table
from tagnotes.sources.tables import LoadSettings

# The standard selection of note files: Markdown and text files outside the log folder.
STANDARD = LoadSettings(run_id=0, run_ts_micros=0, extensions="md,txt", exclude_dirs=("logs",))
FIRST_RUN = 1
HOT_TOKEN = "team-daily-standup"


def _files(spark, folder):
    return tables.note_files(spark, folder)


def _standard_docs(spark, folder) -> DataFrame:
    return FS.decode_documents(FS.filter_files(_files(spark, folder), STANDARD))


def _standard_judged(spark, folder) -> DataFrame:
    return V.judge_blocks(X.extract_blocks(_standard_docs(spark, folder)))


def _run1(spark, folder) -> LoadSettings:
    return tables.load_run(spark, folder, FIRST_RUN)


def _run1_judged(spark, folder) -> DataFrame:
    return judged_blocks(_files(spark, folder), _run1(spark, folder))


def _folder_of(path):
    return T.path_part(path, 2)


def scan_files(spark: SparkSession, folder: str) -> DataFrame:
    """Every file of the vault listing with size and time, hidden names left out."""
    return FS.list_files(_files(spark, folder), include_hidden=False).select(
        "path", "modification_time", "length"
    )


def skipped_files(spark: SparkSession, folder: str) -> DataFrame:
    """Every file the first load does not read, with the reason."""
    return FS.skipped_files(_files(spark, folder), _run1(spark, folder))


def decode_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Selected files as text: UTF-8, bad bytes dropped, line ends normalised."""
    return _standard_docs(spark, folder).select("path", "text")


def extract_blocks(spark: SparkSession, folder: str) -> DataFrame:
    """Entries of every selected file: trimmed header and body."""
    return X.extract_blocks(_standard_docs(spark, folder)).select(
        "path", "block_pos", "header", "content"
    )


def extract_blocks_stop_at_next(spark: SparkSession, folder: str) -> DataFrame:
    """Entries whose body also ends at the next entry's start marker."""
    return X.extract_blocks(_standard_docs(spark, folder), stop_at_next_block=True).select(
        "path", "block_pos", "header", "content"
    )


def parse_headers(spark: SparkSession, folder: str) -> DataFrame:
    """Strict JSON verdict and sorted keys of every header."""
    return V.parse_headers(_standard_judged(spark, folder))


def validate_headers(spark: SparkSession, folder: str) -> DataFrame:
    """Header-level reason and absent required keys of every block."""
    return V.validate_headers(_standard_judged(spark, folder))


def normalize_records(spark: SparkSession, folder: str) -> DataFrame:
    """Typed fields of every block with a valid header."""
    return V.normalize_records(_standard_judged(spark, folder))


def enforce_constraints(spark: SparkSession, folder: str) -> DataFrame:
    """First reason the store would refuse each block, null when accepted."""
    return V.enforce_constraints(_standard_judged(spark, folder))


def reject_report(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected blocks of the first load, written as its quarantine table."""
    return write_table(V.reject_report(_run1_judged(spark, folder)), fresh_folder(spark, "rejects"))


def reject_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected blocks per folder and reason."""
    rej = V.reject_report(_run1_judged(spark, folder))
    return rej.groupBy(_folder_of(F.col("path")).alias("folder"), "reject_reason").agg(
        F.count(F.lit(1)).cast("bigint").alias("blocks"),
        F.count_distinct("path").cast("bigint").alias("files"),
    )


def resource_dates(spark: SparkSession, folder: str) -> DataFrame:
    """First real calendar date among each accepted entry's resources."""
    return V.accepted(_run1_judged(spark, folder)).select(
        "path", "block_pos", "echo_token", "resource_date"
    )


def bad_resource_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Date-like resources of accepted entries that are not usable dates."""
    acc = V.accepted(_run1_judged(spark, folder))
    el = acc.select("path", "block_pos", "resource_date",
                    F.posexplode("resources").alias("pos", "value"))
    date_like = F.col("value").rlike(r"\A\p{Nd}") & F.col("value").contains("-")
    return el.where(date_like & parse_resource_date(F.col("value")).isNull()).select(
        "path", "block_pos", (F.col("pos") + 1).cast("int").alias("position"), "value",
        F.col("resource_date").alias("qualified_date"),
    )


def overlapping_bodies(spark: SparkSession, folder: str) -> DataFrame:
    """Entries whose body swallows later entries, with both body lengths."""
    both = X.extract_blocks_both(_standard_docs(spark, folder))
    swallowed = T.count_occurrences(F.col("content"), T.START_MARKER)
    return both.where(F.col("content").contains(T.START_MARKER)).select(
        "path", "block_pos", swallowed.alias("swallowed"),
        F.length("content").cast("bigint").alias("body_chars"),
        F.length("short_content").cast("bigint").alias("short_chars"),
    )


def suspicious_body_cuts(spark: SparkSession, folder: str) -> DataFrame:
    """Entries cut by ten hyphens that are not a plain separator line."""
    cuts = X.body_cuts(_standard_docs(spark, folder))
    return cuts.where(F.col("line") != T.SEPARATOR).select("path", "block_pos", "line")


def dry_run_preview(spark: SparkSession, folder: str) -> DataFrame:
    """What a load would find in every selected file, one row per block or per empty file."""
    docs = _standard_docs(spark, folder)
    judged = V.judge_blocks(X.extract_blocks(docs))
    preview_reason = F.coalesce(
        F.when(F.col("header_reason").isNotNull(), F.col("header_reason")),
        F.when(F.col("has_non_string_tag"), F.lit("tag_not_string")),
    )
    ok = preview_reason.isNull()
    content_preview = F.when(
        F.length("content") > 100, F.concat(F.substring("content", 1, 100), F.lit("..."))
    ).otherwise(F.col("content"))
    rows = judged.select(
        "path",
        (F.col("block_pos") + 1).cast("int").alias("entry_no"),
        preview_reason.alias("reject_reason"),
        "missing_fields",
        F.col("token_text").alias("echo_token"),
        F.when(ok, F.col("summary_text")).alias("summary"),
        F.when(ok, F.array_join("tags_written", ", ")).alias("tags_text"),
        F.when(ok, F.col("resource_count")).cast("int").alias("resource_count"),
        F.when(ok, F.col("preview_active")).alias("is_active"),
        F.when(ok, content_preview).alias("content_preview"),
        F.when(ok, F.length("content")).cast("int").alias("content_length"),
    )
    counts = rows.groupBy("path").agg(F.count(F.lit(1)).cast("int").alias("blocks_in_file"))
    per_file = docs.select("path").join(counts, "path", "left").select(
        "path", F.coalesce("blocks_in_file", F.lit(0)).alias("blocks_in_file")
    )
    empty = per_file.where(F.col("blocks_in_file") == 0)
    empty_rows = empty.select(
        "path", "blocks_in_file", F.lit(None).cast("int").alias("entry_no"),
        F.lit(None).cast("string").alias("reject_reason"),
        F.lit(None).cast("array<string>").alias("missing_fields"),
        *[F.lit(None).cast(t).alias(c) for c, t in [
            ("echo_token", "string"), ("summary", "string"), ("tags_text", "string"),
            ("resource_count", "int"), ("is_active", "boolean"), ("content_preview", "string"),
            ("content_length", "int")]],
    )
    return rows.join(per_file, "path").select(empty_rows.columns).unionByName(empty_rows)


def record_revision_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Header fields and amount of body text that changed from one accepted version to the next."""
    judged = write_table(_run1_judged(spark, folder), fresh_folder(spark, "blocks"))
    return revision_diff(V.accepted(judged))


def author_reject_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per author: files, entries found and rejected, the main reason, and the file to mend first."""
    files = FS.filter_files(_files(spark, folder), _run1(spark, folder)).select("path")
    return authors_to_help(files, tables.read_table(spark, folder, "file_edits"), _run1_judged(spark, folder))


def authors_to_help(files: DataFrame, edits: DataFrame, judged: DataFrame) -> DataFrame:
    """Count found and rejected entries per author of the latest edit of their file.

    Files without an edit, or whose latest edit names nobody, belong to the null author. Of equally
    frequent reasons and equally bad files the first in byte order is named.
    """
    latest = edits.groupBy("path").agg(F.max_by("author", F.struct("edited_at", "edit_id")).alias("author"))
    rejected = judged.groupBy("path", "reject_reason").agg(F.count(F.lit(1)).alias("n"))
    owned = files.join(latest, "path", "left").join(rejected, "path", "left")
    is_reject = F.col("reject_reason").isNotNull()
    per_file = owned.groupBy("author", "path").agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("found"), F.coalesce(F.sum(F.when(is_reject, F.col("n"))), F.lit(0)).alias("rejected"))
    first = lambda name, n: F.min(F.when(F.col(n) > 0, F.struct((-F.col(n)).alias("n"), name)))[name]
    totals = per_file.groupBy("author").agg(
        F.count(F.lit(1)).alias("files"), F.sum("found").alias("found"), F.sum("rejected").alias("rejected"),
        first("path", "rejected").alias("worst_path"))
    reasons = (
        owned.where(is_reject).groupBy("author", "reject_reason").agg(F.sum("n").alias("n"))
        .groupBy(F.col("author").alias("_author")).agg(first("reject_reason", "n").alias("main_reason"))
    )
    return totals.join(reasons, F.col("author").eqNullSafe(F.col("_author")), "left").select(
        "author", "files", "found", "rejected", "main_reason", "worst_path")


def file_block_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per file of the first load: bytes, characters, blocks, accepted and rejected."""
    settings = _run1(spark, folder)
    docs = FS.decode_documents(FS.filter_files(_files(spark, folder), settings))
    judged = V.judge_blocks(X.extract_blocks(docs.select("path", "text"), settings.stop_at_next_block))
    per_file = judged.groupBy("path").agg(
        F.count(F.lit(1)).alias("blocks"),
        F.count_if(F.col("reject_reason").isNull()).alias("accepted"),
    )
    return docs.select("path", "length", F.length("text").alias("chars")).join(
        per_file, "path", "left"
    ).select(
        "path",
        F.col("length").cast("bigint").alias("bytes"),
        F.col("chars").cast("bigint"),
        F.coalesce("blocks", F.lit(0)).cast("int").alias("blocks"),
        F.coalesce("accepted", F.lit(0)).cast("int").alias("accepted"),
        (F.coalesce("blocks", F.lit(0)) - F.coalesce("accepted", F.lit(0))).cast("int").alias("rejected"),
    )


def duplicate_files(spark: SparkSession, folder: str) -> DataFrame:
    """Files whose bytes equal another file's, with the first path of their group.

    Files are grouped on a 256-bit digest plus length, so no contents are shuffled or compared.
    """
    same = ["digest", "length"]
    files = _files(spark, folder).select("path", "length", F.sha2("content", 256).alias("digest"))
    groups = files.groupBy(*same).agg(F.min("path").alias("group_first"), F.count(F.lit(1)).alias("copies"))
    return files.join(groups.where(F.col("copies") > 1), same).select("path", "group_first", "copies")


def _classified(spark, folder):
    """Accepted blocks of the first load, the versions its change log lists."""
    return V.accepted(_run1_judged(spark, folder))


def token_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens defined in more than one file, with the file whose version wins."""
    acc = _classified(spark, folder)
    return (
        acc.groupBy("echo_token")
        .agg(
            F.count_distinct("path").cast("bigint").alias("files"),
            F.count(F.lit(1)).cast("bigint").alias("versions"),
            F.max(F.struct("path", "block_pos"))["path"].alias("winner_path"),
        )
        .where(F.col("files") >= 2)
    )


def token_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Revision history of one frequently edited note across all files, accepted or not."""
    judged = _run1_judged(spark, folder).where(F.col("echo_token") == HOT_TOKEN).select(
        "path", "block_pos", "modification_time", "reject_reason",
        F.when(F.col("reject_reason").isNull(), F.col("summary")).alias("summary"),
    )
    # A hot note may own a large share of all blocks, so the versions are numbered by range
    # partitions rather than by a window without a partition, which would run in one task.
    return rank_rows(judged, ["path", "block_pos"], "seq").select(
        "seq", "path", "block_pos", "modification_time", "reject_reason", "summary"
    )


def tag_spelling_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Lower-cased tag names written in several spellings across accepted entries."""
    acc = _classified(spark, folder)
    uses = acc.select(F.explode(F.arrays_zip(
        F.col("tags_written").alias("form"), F.col("tags").alias("name"))).alias("t"))
    return (
        uses.groupBy(F.col("t.name").alias("name"))
        .agg(F.array_sort(F.collect_set("t.form")).alias("spellings"),
             F.count(F.lit(1)).cast("bigint").alias("uses"))
        .where(F.size("spellings") >= 2)
    )


def records_not_in_vault(spark: SparkSession, folder: str) -> DataFrame:
    """Stored records whose token no accepted entry of the vault carries any more."""
    acc = _classified(spark, folder).select("echo_token").distinct()
    return tables.records(spark, folder).join(acc, "echo_token", "left_anti").select(
        "id", "echo_token", "is_active", "created_at"
    )


def approx_distinct_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct tokens and exact accepted blocks per folder (HyperLogLog++)."""
    acc = _classified(spark, folder)
    return acc.groupBy(_folder_of(F.col("path")).alias("folder")).agg(
        F.approx_count_distinct("echo_token", 0.01).cast("double").alias("distinct_tokens"),
        F.count(F.lit(1)).cast("bigint").alias("versions"),
    )


def approx_body_length_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated median, 90th and 99th percentile body lengths per folder."""
    acc = _classified(spark, folder)
    q = F.percentile_approx(F.length("content"), [0.5, 0.9, 0.99], 10000)
    return acc.groupBy(_folder_of(F.col("path")).alias("folder")).agg(
        F.count(F.lit(1)).cast("bigint").alias("blocks"), q.alias("q")
    ).select(
        "folder", "blocks",
        F.col("q")[0].cast("bigint").alias("p50"),
        F.col("q")[1].cast("bigint").alias("p90"),
        F.col("q")[2].cast("bigint").alias("p99"),
    )


# Reference SQL (DuckDB, over ``note_files`` registered as a view) for the file-level job whose
# result plain SQL states directly; the tests compare the job with it.
DUPLICATE_FILES_SQL = """
WITH g AS (SELECT content, min(path) AS group_first, count(*)::BIGINT AS copies
           FROM note_files GROUP BY content HAVING count(*) > 1)
SELECT f.path, g.group_first, g.copies FROM note_files f JOIN g ON f.content = g.content
"""
