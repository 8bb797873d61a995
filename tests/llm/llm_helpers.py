"""Builder of small document tables; all texts are made up for the tests."""

from __future__ import annotations

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, size string, rank string"


def frame(spark, texts, source="s", lang="en"):
    """Documents with ids from 0 on, and extra columns whose names operators use themselves."""
    return spark.createDataFrame(
        [(i, t, lang, source, len(t or ""), "own", "own") for i, t in enumerate(texts)], SCHEMA)
