"""Delivery of a store to PostgreSQL as files that its COPY command reads in bulk.

A bundle is a folder with one subfolder of text files per table, the script ``load.sql`` that loads them
in one transaction, and the table ``left_out`` with every row that the target's schema refuses, and
why. Writing it needs no database. To load it, run in the folder::

    psql -f load.sql
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tagnotes.operators.validate import MAX_TAG_CHARS, MAX_TOKEN_CHARS
from tagnotes.sources.store import Store, filesystem

# Columns of the target tables in the order of their schema.
TARGET = {
    "kb_records": ["id", "echo_token", "summary", "content", "resources", "created_at", "tags_cache", "is_active"],
    "kb_tags": ["id", "name"],
    "kb_record_tags": ["record_id", "tag_id"],
}
LEFT_OUT = "table_name string, key string, reason string"
MAX_TAG_ID = 2**31 - 1


def _escaped(text: Column) -> Column:
    for raw, spelled in (("\\", "\\\\"), ("\t", "\\t"), ("\n", "\\n"), ("\r", "\\r")):
        text = F.replace(text, F.lit(raw), F.lit(spelled))
    return text


def _array_literal(values: Column) -> Column:
    def quoted(value: Column) -> Column:
        spelled = F.replace(F.replace(value, F.lit("\\"), F.lit("\\\\")), F.lit('"'), F.lit('\\"'))
        return F.coalesce(F.concat(F.lit('"'), spelled, F.lit('"')), F.lit("NULL"))

    return F.concat(F.lit("{"), F.array_join(F.transform(values, quoted), ","), F.lit("}"))


def copy_lines(rows: DataFrame, columns: list[str]) -> DataFrame:
    """Rows in COPY's text format, in the column ``line`` and without line ends."""
    def spelled(name: str) -> Column:
        kind = dict(rows.dtypes)[name]
        if kind.startswith("array"):
            return _escaped(_array_literal(F.col(name)))
        if kind == "timestamp":
            return F.concat(F.date_format(name, "yyyy-MM-dd HH:mm:ss.SSSSSS"), F.lit("+00"))
        if kind == "boolean":
            return F.when(F.col(name), "t").otherwise("f")
        return _escaped(F.col(name).cast("string"))

    return rows.select(F.concat_ws("\t", *[F.coalesce(spelled(c), F.lit("\\N")) for c in columns]).alias("line"))


def _has_nul(*texts: Column) -> Column:
    return F.exists(F.flatten(F.array(*texts)), lambda t: F.coalesce(F.contains(t, F.lit("\0")), F.lit(False)))


def _greatest_stays(rows: DataFrame, key: str, reason: Column) -> DataFrame:
    """Add ``_reason``: why a row is refused, or that a row with the same key has a greater id."""
    judged = rows.withColumn("_reason", reason)
    newest = judged.where(F.col("_reason").isNull()).groupBy(F.col(key).alias("_key")).agg(F.max("id").alias("_newest"))
    return judged.join(newest, F.col(key) == F.col("_key"), "left").withColumn(
        "_reason", F.coalesce("_reason", F.when(F.col("id") < F.col("_newest"), f"repeated_{key}")))


def fit_for_target(store: Store) -> tuple[Store, DataFrame]:
    """The rows that the target's schema takes, and a list of the others with a reason each.

    Of the rows that share a token or a tag name the one with the greatest id stays. A link stays if
    both its ends do, and repeated links stay once.
    """
    records = _greatest_stays(store.records, "echo_token", F.when(
        F.length("echo_token") > MAX_TOKEN_CHARS, "token_too_long").when(
        _has_nul(F.array("echo_token", "summary", "content"), F.col("resources"), F.col("tags_cache")), "nul_character"))
    tags = _greatest_stays(store.tags, "name", F.when(
        F.length("name") > MAX_TAG_CHARS, "name_too_long").when(
        (F.col("id") > MAX_TAG_ID) | (F.col("id") < -MAX_TAG_ID - 1), "id_out_of_range").when(
        _has_nul(F.array("name")), "nul_character"))
    kept = [df.where(F.col("_reason").isNull()) for df in (records, tags)]
    links = store.record_tags.groupBy("record_id", "tag_id").agg(F.count(F.lit(1)).alias("_n"))
    links = links.join(kept[0].select(F.col("id").alias("record_id"), F.lit(True).alias("_record")), "record_id", "left")
    links = links.join(kept[1].select(F.col("id").alias("tag_id"), F.lit(True).alias("_tag")), "tag_id", "left")
    reason = F.when(F.col("_record").isNull(), "no_record").when(F.col("_tag").isNull(), "no_tag")
    link_key = F.concat_ws(",", "record_id", "tag_id")
    surplus = links.withColumn("_lost", F.when(reason.isNotNull(), F.col("_n")).otherwise(F.col("_n") - 1))
    left_out = (
        records.where(F.col("_reason").isNotNull()).select(F.lit("kb_records"), F.col("id").cast("string"), "_reason")
        .union(tags.where(F.col("_reason").isNotNull()).select(F.lit("kb_tags"), F.col("id").cast("string"), "_reason"))
        .union(surplus.where(F.col("_lost") > 0).select(
            F.lit("kb_record_tags"), link_key, F.coalesce(reason, F.lit("repeated_link"))))
        .toDF("table_name", "key", "reason")
    )
    return Store(kept[0].drop("_reason", "_key", "_newest"), kept[1].drop("_reason", "_key", "_newest"),
                 links.where(reason.isNull()).select("record_id", "tag_id")), left_out


def load_script() -> str:
    """A psql script that loads the three tables in one transaction and moves both id sequences on."""
    lines = ["\\set ON_ERROR_STOP on", "BEGIN;"]
    for table, columns in TARGET.items():
        lines.append(f"\\copy {table} ({', '.join(columns)}) FROM PROGRAM 'cat /dev/null {table}/part-*' WITH (FORMAT text, ENCODING 'UTF8')")
    for table in ("kb_records", "kb_tags"):
        lines.append(f"SELECT setval(pg_get_serial_sequence('{table}', 'id'), GREATEST(max(id), 1)) FROM {table} HAVING count(*) > 0;")
    return "\n".join([*lines, "COMMIT;", ""])


def write_bundle(store: Store, folder: str) -> None:
    """Write the tables' files, the load script and the list of rows left out into a new folder."""
    spark = store.records.sparkSession
    fit, left_out = fit_for_target(store)
    for table, rows in zip(TARGET, (fit.records, fit.tags, fit.record_tags)):
        copy_lines(rows, TARGET[table]).write.option("compression", "none").text(f"{folder}/{table}")
    left_out.write.parquet(f"{folder}/left_out")
    fs, path = filesystem(spark, f"{folder}/load.sql")
    out = fs.create(path, False)
    out.write(bytearray(load_script().encode()))
    out.close()


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every line of a bundle with the table it belongs to."""
    parts = [spark.read.option("lineSep", "\n").text(f"{folder}/{t}").select(F.lit(t).alias("table_name"), F.col("value").alias("line"))
             for t in TARGET]
    return parts[0].union(parts[1]).union(parts[2])
