"""The stored tables (records, tags, links) as versioned Parquet folders.

A store version is a folder whose table ``manifest/`` lists the data files of the three tables and
the folder that each table lies in: below the version itself, or elsewhere when a load committed
its tables one by one. Spark's Parquet writer leaves a ``_SUCCESS`` marker only when a table is
complete, and the manifest is written last. A reader refuses a version where a marker or a listed
file is missing. Versions are never changed in place: a load writes a new version and then
publishes it with an empty marker file, so readers see either the old version or the new one,
never a mix.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagnotes import schemas
from tagnotes.session import configure

TABLES = ("records", "tags", "record_tags")
MANIFEST = "manifest"


@dataclass
class Store:
    """The three stored tables."""

    records: DataFrame
    tags: DataFrame
    record_tags: DataFrame

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)


def conform_table(df: DataFrame, name: str) -> DataFrame:
    """Project one of the stored tables onto its fixed column order and types."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schemas.STORE_SCHEMAS[name].fields])


def conform(store: Store) -> Store:
    """Project the tables onto their fixed column order and types."""
    return Store(*(conform_table(store.table(name), name) for name in TABLES))


def empty_store(spark: SparkSession) -> Store:
    """A store with no rows."""
    return Store(*(spark.createDataFrame([], schemas.STORE_SCHEMAS[n]) for n in TABLES))


def filesystem(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = filesystem(spark, path)
    return bool(fs.exists(p))


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write a table into a new folder and return it read back from there."""
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def write_store(store: Store, folder: str) -> Store:
    """Write the three tables as one store version into a new folder and reload it."""
    store = conform(store)
    for name in TABLES:
        store.table(name).write.mode("errorifexists").parquet(f"{folder}/{name}")
    return assemble_version(store.records.sparkSession, folder, {name: name for name in TABLES})


def assemble_version(spark: SparkSession, folder: str, places: dict[str, str]) -> Store:
    """Make a store version of tables that are already written.

    ``places`` has the folder of each table, as a full path or relative to the version's ``folder``.
    """
    store = _open(spark, folder, places)
    files = [(name, places[name], path.rsplit("/", 1)[-1]) for name in TABLES for path in store.table(name).inputFiles()]
    files += [(name, places[name], None) for name in TABLES]  # a table without rows may have no files
    spark.createDataFrame(sorted(files, key=str), "table string, folder string, file string").coalesce(1).write.parquet(
        f"{folder}/{MANIFEST}")
    return read_store(spark, folder)


def _place(folder: str, place: str) -> str:
    return place if "/" in place else f"{folder}/{place}"


def _open(spark: SparkSession, folder: str, places: dict[str, str]) -> Store:
    return Store(*(
        spark.read.schema(schemas.STORE_SCHEMAS[n]).parquet(_place(folder, places[n])) for n in TABLES
    ))


def _listed(spark: SparkSession, folder: str) -> list[tuple[str, str, str | None]]:
    """The manifest: table, its folder, and the name of each of its data files."""
    return [tuple(r) for r in spark.read.parquet(f"{folder}/{MANIFEST}").select("table", "folder", "file").collect()]


def is_complete(spark: SparkSession, folder: str) -> bool:
    """True when the list of the version's files and every table in it has its completion marker."""
    return not _unfinished(spark, folder)


def _unfinished(spark: SparkSession, folder: str) -> list[str]:
    if not path_exists(spark, f"{folder}/{MANIFEST}/_SUCCESS"):
        return [*(n for n in TABLES if not path_exists(spark, f"{folder}/{n}/_SUCCESS")), MANIFEST]
    places = {table: place for table, place, _ in _listed(spark, folder)}
    return [n for n in TABLES if not path_exists(spark, f"{_place(folder, places[n])}/_SUCCESS")]


def read_store(spark: SparkSession, folder: str) -> Store:
    """Read a store version with the fixed schemas; refuse an incomplete version."""
    configure(spark)
    missing = _unfinished(spark, folder)
    if missing:
        raise ValueError(f"store version {folder} is incomplete: {', '.join(missing)} not finished")
    rows = _listed(spark, folder)
    store = _open(spark, folder, {table: place for table, place, _ in rows})
    found = {(n, path.rsplit("/", 1)[-1]) for n in TABLES for path in store.table(n).inputFiles()}
    lost = sorted({(table, file) for table, _, file in rows if file} - found)
    if lost:
        raise ValueError(f"store version {folder} is incomplete: {len(lost)} data files missing, first {'/'.join(lost[0])}")
    return store


def publish(spark: SparkSession, version_folder: str) -> None:
    """Make a complete version visible by creating its ``_PUBLISHED`` marker.

    Creating one empty file is atomic, and readers pick the newest published version, so they see
    the previous version until this call and the new one in full after it.
    """
    if not is_complete(spark, version_folder):
        raise ValueError(f"refusing to publish incomplete store version {version_folder}")
    fs, marker = filesystem(spark, f"{version_folder}/_PUBLISHED")
    fs.create(marker, True).close()


def current_version(spark: SparkSession, store_root: str) -> str | None:
    """The newest complete published version folder under ``store_root``, or None.

    Names sort by age. Versions that a stopped load left unfinished are passed over.
    """
    fs, root = filesystem(spark, store_root)
    if not fs.exists(root):
        return None
    names = sorted(st.getPath().getName() for st in fs.listStatus(root) if st.isDirectory())
    for name in reversed(names):
        folder = f"{store_root}/{name}"
        if path_exists(spark, f"{folder}/_PUBLISHED") and is_complete(spark, folder):
            return folder
    return None
