"""File listing, selection and decoding.

A vault is a folder tree of note files. It reaches the jobs either as a real folder read with
``scan_directory``, or as a table with the same columns (``path``, ``modification_time``,
``length``, ``content``). Paths are relative to the vault root.
"""

from __future__ import annotations

import re
import warnings
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tagnotes.functions import text as T
from tagnotes.session import configure, fresh_folder
from tagnotes.sources.store import path_exists
from tagnotes.sources.tables import LoadSettings


LISTING = "path string, modification_time timestamp, length long"
READ_BYTES = 128 << 20  # bytes of files that one task reads, about
BATCH_BYTES = 8 << 20  # bytes of files that a task passes on together, about


def _open_root(root: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """The file system of a root folder and the folder's path in it.

    Only a root with a scheme is read as an address, where ``%`` and ``#`` have a meaning.
    """
    local = re.match("file:(?://)?(?=/)", root)
    if local or not re.match("[A-Za-z][A-Za-z0-9+.-]*:/", root):
        return pyarrow.fs.LocalFileSystem(), root[local.end() :] if local else root
    return pyarrow.fs.FileSystem.from_uri(root)


def list_tree(spark: SparkSession, root: str) -> DataFrame:
    """Path below the root, time and size of every regular file, hidden and empty ones included.

    Tasks list the folders, one level of the tree after the other, so neither the driver nor a single
    task ever holds the whole listing. A missing root gives an empty table and a warning.
    """
    configure(spark)
    root = root.rstrip("/")
    if not path_exists(spark, root):
        warnings.warn(f"there is no folder {root}; nothing is read", stacklevel=2)
        return spark.createDataFrame([], LISTING)

    def list_folders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        source, top = _open_root(root)
        for batch in batches:
            for folder in batch.column(0).to_pylist():
                inside = source.get_file_info(pyarrow.fs.FileSelector(f"{top}/{folder}".rstrip("/")))
                inside = [i for i in inside if i.type in (pyarrow.fs.FileType.File, pyarrow.fs.FileType.Directory)]
                yield pa.record_batch({
                    "path": pa.array([f"{folder}/{i.base_name}".lstrip("/") for i in inside], pa.string()),
                    "modification_time": pa.array([i.mtime_ns // 1000 for i in inside], pa.timestamp("us", "UTC")),
                    "length": pa.array([i.size if i.is_file else None for i in inside], pa.int64()),
                })

    out, tasks = fresh_folder(spark, "listing"), spark.sparkContext.defaultParallelism
    level, depth = spark.createDataFrame([("",)], "path string"), 0
    while level.limit(1).count():
        level.repartition(tasks).mapInArrow(list_folders, LISTING).write.parquet(f"{out}/depth={depth:04d}")
        level = spark.read.schema(LISTING).parquet(f"{out}/depth={depth:04d}").where(F.col("length").isNull()).select("path")
        depth += 1
    found = spark.read.schema(LISTING).parquet(*(f"{out}/depth={d:04d}" for d in range(depth)))
    return found.where(F.col("length").isNotNull())


def with_content(listing: DataFrame, root: str) -> DataFrame:
    """Add the bytes of listed files, read by tasks that get about equally much."""
    root = root.rstrip("/")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        source, top = _open_root(root)
        for batch in batches:
            start, size, content = 0, 0, []
            for i, path in enumerate(batch.column(0).to_pylist()):
                with source.open_input_stream(f"{top}/{path}", compression=None) as stream:
                    content.append(stream.read())
                size += len(content[-1])
                if size > BATCH_BYTES or i == batch.num_rows - 1:
                    part = batch.slice(start, len(content))
                    yield pa.record_batch([*part.columns, pa.array(content, pa.binary())], names=[*batch.schema.names, "content"])
                    start, size, content = i + 1, 0, []

    size = listing.agg(F.sum("length")).first()[0] or 0
    tasks = max(listing.sparkSession.sparkContext.defaultParallelism, size // READ_BYTES)
    return listing.select("path", "modification_time", "length").repartition(tasks).mapInArrow(read, f"{LISTING}, content binary")


def scan_directory(spark: SparkSession, root: str, include_hidden: bool = False) -> DataFrame:
    """Read a folder tree: one row per regular file with its relative path, time, size and bytes.

    Empty files are listed too. Files with a name or folder that starts with ``_`` or ``.`` are
    listed only with ``include_hidden``.
    """
    return with_content(list_files(list_tree(spark, root), include_hidden), root)


def list_files(files: DataFrame, include_hidden: bool = False) -> DataFrame:
    """Every file of a listing, leaving out hidden names unless asked to keep them."""
    if include_hidden:
        return files
    return files.where(~T.is_hidden_path(F.col("path")))


def extension_filter(settings: LoadSettings):
    """Predicate on ``path`` for the load's suffix list (None when every file passes)."""
    wanted = settings.extension_set()
    if wanted is None:
        return None
    return T.file_suffix(F.col("path")).isin(sorted(wanted))


def excluded_filter(settings: LoadSettings):
    """Predicate on ``path``: the folder at the settings' level is one of the excluded names."""
    if not settings.exclude_dirs:
        return F.lit(False)
    folder = T.path_part(F.col("path"), settings.folder_level)
    return F.coalesce(folder.isin(list(settings.exclude_dirs)), F.lit(False))


def selected_files(files: DataFrame, settings: LoadSettings) -> DataFrame:
    """Files passing the suffix and hidden-name selection, excluded folders included.

    These are the files a load counts; ``filter_files`` then drops the excluded folders.
    """
    df = list_files(files, settings.include_hidden)
    ext = extension_filter(settings)
    return df if ext is None else df.where(ext)


def reads(settings: LoadSettings) -> Column:
    """Predicate on ``path``: a load reads this file."""
    ext = extension_filter(settings)
    read = ~excluded_filter(settings) if ext is None else ext & ~excluded_filter(settings)
    return read if settings.include_hidden else ~T.is_hidden_path(F.col("path")) & read


def filter_files(files: DataFrame, settings: LoadSettings) -> DataFrame:
    """The files a load reads: listed suffixes, ignoring case, outside excluded folders."""
    return files.where(reads(settings))


def skipped_files(files: DataFrame, settings: LoadSettings) -> DataFrame:
    """Every file a load does not read, with the first reason it is skipped."""
    path = F.col("path")
    hidden = F.lit(False) if settings.include_hidden else T.is_hidden_path(path)
    ext = extension_filter(settings)
    bad_ext = F.lit(False) if ext is None else ~ext
    reason = (
        F.when(hidden, "hidden")
        .when(bad_ext, "extension")
        .when(excluded_filter(settings), "excluded_folder")
    )
    return files.select(
        "path", reason.alias("reason"), T.file_suffix(path).alias("suffix")
    ).where(F.col("reason").isNotNull())


def decode_documents(files: DataFrame) -> DataFrame:
    """Turn file bytes into text: UTF-8 with bad bytes dropped, CR LF and lone CR turned into LF.

    Other columns of the input are kept. A byte-order mark stays as U+FEFF.
    """
    text = T.normalize_newlines(T.decode_utf8_dropping(F.col("content")))
    return files.withColumn("text", text).drop("content")
