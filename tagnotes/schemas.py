"""Fixed schemas of the stored tables and of the tables the jobs exchange."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

STRINGS = ArrayType(StringType(), containsNull=True)

# Stored record table: one row per note entry, keyed by its token.
RECORDS = StructType([
    StructField("id", LongType(), False),
    StructField("echo_token", StringType(), False),
    StructField("summary", StringType(), False),
    StructField("content", StringType(), False),
    StructField("resources", STRINGS, False),
    StructField("created_at", TimestampType(), False),
    StructField("tags_cache", STRINGS, False),
    StructField("is_active", BooleanType(), False),
])

# Stored tag dimension.
TAGS = StructType([
    StructField("id", LongType(), False),
    StructField("name", StringType(), False),
])

# Many-to-many links between records and tags.
RECORD_TAGS = StructType([
    StructField("record_id", LongType(), False),
    StructField("tag_id", LongType(), False),
])

# Listing of the files under a vault root.
FILES = StructType([
    StructField("path", StringType(), False),
    StructField("modification_time", TimestampType(), False),
    StructField("length", LongType(), False),
    StructField("content", BinaryType(), False),
])

# Search views over the store.
VIEW = StructType([
    StructField("id", LongType(), False),
    StructField("echo_token", StringType(), False),
    StructField("summary", StringType(), False),
    StructField("content", StringType(), False),
    StructField("resources", STRINGS, False),
    StructField("is_active", BooleanType(), False),
    StructField("created_at", TimestampType(), False),
    StructField("tags", STRINGS, False),
])

RECORD_COLUMNS = [f.name for f in RECORDS.fields]
VIEW_COLUMNS = [f.name for f in VIEW.fields]

# Per-run counters of a load.
RUN_STATS = StructType([
    StructField("total_files", LongType()),
    StructField("processed_files", LongType()),
    StructField("records_found", LongType()),
    StructField("records_updated", LongType()),
    StructField("records_failed", LongType()),
])

# Change log of a load: what each accepted entry version did to the store.
CHANGES = StructType([
    StructField("path", StringType()),
    StructField("block_pos", IntegerType()),
    StructField("echo_token", StringType()),
    StructField("action", StringType()),
    StructField("applied_date", DateType()),
])

STORE_SCHEMAS = {"records": RECORDS, "tags": TAGS, "record_tags": RECORD_TAGS}
