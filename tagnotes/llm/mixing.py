"""Mixing sources of text to target weights without repeating any source too often.

Each source has a weight and asks for that share of the words. A source can give at most
``max_epochs`` times its own size, so the shares are filled like connected vessels with lids:
sources that reach their lid are fixed there, what they cannot take is shared out again by
weight, and this repeats until no source is above its lid. Every document of a source is then
repeated alike: some whole repetitions and one fractional repetition, a run of its words whose
length is rounded up or down by a seeded hash. All of it is built-in column functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tagnotes.llm.tables import documents, stored
from tagnotes.operators.ids import rank_rows

WORD = r"[^\x20\x09-\x0D]+"
SPACED_WORD = r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+"
WEIGHTS = (1, 2, 3)
MAX_EPOCHS = 3


def chance(seed: int, *keys: str) -> Column:
    """A number in [0, 1) that depends on the seed and the keys alone."""
    return F.pmod(F.xxhash64(F.lit(seed), *keys), F.lit(1 << 52)) / F.lit(float(1 << 52))


def source_targets(sized: DataFrame, weights: tuple[int, ...] = WEIGHTS,
                   max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """Words to take from each source: columns source, source_size and target.

    ``sized`` has ``source`` and ``size``. Sources in code point order, null last, get the
    ``weights`` in turn.
    """
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    ranked = rank_rows(totals.withColumn("_none", F.col("source").isNull()), ["_none", "source"])
    turn = F.pmod(F.col("rank") - 1, F.lit(len(weights))).cast("int")
    sources = stored(
        ranked.select(
            "source", "source_size",
            F.get(F.array(*[F.lit(float(w)) for w in weights]), turn).alias("weight"),
            (F.col("source_size") * max_epochs).cast("double").alias("lid"),
        ),
        "sources",
    )
    # A source is full where its share reaches its lid. The level (words per unit of weight) only
    # rises from round to round, so the loop ends when a round fills no further source.
    level, full = 0.0, -1
    while True:
        at_lid = F.col("weight") * F.lit(level) >= F.col("lid")
        row = sources.agg(
            F.sum("source_size").alias("total"),
            F.coalesce(F.sum(F.when(at_lid, F.col("lid"))), F.lit(0.0)).alias("given"),
            F.sum(F.when(~at_lid, F.col("weight"))).alias("open"),
            F.count_if(at_lid).alias("full"),
        ).first()
        if not row["open"] or row["full"] == full:
            break
        full = row["full"]
        level = max(level, (row["total"] - row["given"]) / row["open"])
    return sources.select(
        "source", "source_size",
        F.least(F.col("lid"), F.col("weight") * F.lit(level)).alias("target"),
    )


def mix(docs: DataFrame, seed: int = 17, weights: tuple[int, ...] = WEIGHTS,
        max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """Add to every document its size, its source's size and target, and what the mix takes.

    New columns: size, source_size, target, whole (whole repetitions), part (words of the
    fractional one) and taken (words in all). Null and empty texts have size 0 and give nothing;
    a null source is a source of its own. Repeated rows are repeated documents.
    """
    added = ["size", "source_size", "target", "whole", "part", "taken"]
    kept = docs.drop(*[c for c in docs.columns if c.lower() in added])
    sized = kept.withColumn("size", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long"))
    targets = source_targets(sized.select("source", "size"), weights, max_epochs)
    targets = targets.withColumnRenamed("source", "_source")
    epochs = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    return (
        sized.join(targets, F.col("source").eqNullSafe(F.col("_source")))
        .withColumn("whole", F.floor(epochs))
        .withColumn("part", F.floor((epochs - F.col("whole")) * F.col("size") + chance(seed, "doc_id", "source")))
        .withColumn("taken", F.col("whole") * F.col("size") + F.col("part"))
        .drop("_source")
    )


def repeat_documents(docs: DataFrame, seed: int = 17, weights: tuple[int, ...] = WEIGHTS,
                     max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """The mixed collection itself: one row per repetition, with the columns of ``docs``.

    The fractional repetition holds a run of consecutive words from a seeded place in the text.
    """
    # The document travels as one column, so its own columns cannot clash with those of the mix.
    whole_rows = docs.select("doc_id", "source", "text", F.struct(*docs.columns).alias("_doc"))
    words = F.regexp_extract_all("text", F.lit(SPACED_WORD), F.lit(0))
    first = F.floor(chance(seed + 1, "doc_id", "source") * (F.col("size") - F.col("part") + 1)).cast("int") + 1
    run = F.array_join(F.slice(words, first, F.col("part").cast("int")), "")
    # Turn 0 is the fractional repetition, the others are whole ones.
    turns = F.filter(F.sequence(F.lit(0), F.col("whole").cast("int")), lambda i: (i > 0) | (F.col("part") > 0))
    mixed = (
        mix(whole_rows, seed, weights, max_epochs)
        .withColumn("_turn", F.explode(turns))
        .withColumn("_text", F.when(F.col("_turn") == 0, run).otherwise(F.col("text")))
    )
    new = {"text": F.col("_text")}
    if "n_chars" in docs.columns:
        length = F.coalesce(F.length("_text"), F.lit(0))
        new["n_chars"] = length.cast(docs.schema["n_chars"].dataType)
    return mixed.select(*[new.get(c, F.col(f"_doc.`{c}`")).alias(c) for c in docs.columns])


def mix_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document a mix with source weights 1, 2, 3 in turn takes."""
    docs = documents(spark, folder).select("doc_id", "source", "text")
    return mix(docs).select("doc_id", "size", "source_size", "target", "taken", "whole", "part")
