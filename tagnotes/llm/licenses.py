"""Finding licence notices in texts by their rarest words.

Each notice has a key phrase that must be there word for word. The phrases are indexed by their
rarest words, with each word's place in the phrase. A text is searched only around the places of
such words: both rare words of a phrase must stand at the right distance from each other, and only
then is the whole phrase compared. How much of the longer usual wording stands around it, word
for word in its place, gives the score. All of it is built-in column functions on one row, so
nothing is shuffled.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tagnotes.llm.tables import documents

# Words are runs of digits, letters a to z and all characters beyond ASCII.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class Notice:
    """A licence's label, its key phrase and the usual wording that the phrase is part of."""

    label: str
    phrase: str
    wording: str
    base: bool = False


NOTICES = (
    Notice("mit", "under the mit license", "released under the mit license", base=True),
    Notice("apache-2", "apache license version 2", "licensed under the apache license version 2 0", base=True),
    Notice("cc-by-nc", "cc by nc", "licensed under cc by nc 4 0", base=True),
    Notice("gpl-3", "gnu general public license version 3",
           "this work is licensed under the gnu general public license version 3"),
    Notice("gpl-2", "gnu general public license version 2",
           "this work is licensed under the gnu general public license version 2"),
    Notice("mit", "permission is hereby granted free of charge to any person obtaining a copy",
           "permission is hereby granted free of charge to any person obtaining a copy of this software"),
    Notice("gpl-3", "gnu general public license as published by the free software foundation either version 3",
           "gnu general public license as published by the free software foundation either version 3 of the license"),
    Notice("gpl-2", "gnu general public license as published by the free software foundation either version 2",
           "gnu general public license as published by the free software foundation either version 2 of the license"),
    Notice("lgpl", "gnu lesser general public license",
           "under the terms of the gnu lesser general public license as published by the free software foundation"),
    Notice("agpl", "gnu affero general public license",
           "under the terms of the gnu affero general public license as published by the free software foundation"),
    Notice("mpl-2", "mozilla public license", "subject to the terms of the mozilla public license v 2 0"),
    Notice("bsd", "redistribution and use in source and binary forms",
           "redistribution and use in source and binary forms with or without modification are permitted"),
    Notice("isc", "permission to use copy modify and or distribute this software",
           "permission to use copy modify and or distribute this software for any purpose with or without fee"),
    Notice("cc-by-sa", "cc by sa", "licensed under cc by sa 4 0"),
    Notice("unlicense", "free and unencumbered software",
           "this is free and unencumbered software released into the public domain"),
)


@dataclass(frozen=True)
class Posting:
    """A notice with its two rarest words and their places in its phrase."""

    notice: Notice
    rare: tuple[tuple[str, int], tuple[str, int]]


def build_index(notices: tuple[Notice, ...] = NOTICES) -> tuple[Posting, ...]:
    """Postings of all notices; rare words are those in the fewest wordings."""
    spread = Counter(w for n in notices for w in set(n.wording.split()))
    postings = []
    for notice in notices:
        words = notice.phrase.split()
        ranked = sorted(range(len(words)), key=lambda i: (spread[words[i]], -len(words[i]), i))
        first, second = ranked[0], ranked[1]
        postings.append(Posting(notice, ((words[first], first), (words[second], second))))
    return tuple(postings)


def text_words(text: Column) -> Column:
    """The words of a text with ``A-Z`` in lower case; none for null."""
    lowered = F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER)
    return F.array_remove(F.split(lowered, BETWEEN_WORDS), "")


def _word(words: Column, at: Column) -> Column:
    return F.when(at >= 0, F.get(words, at))


def _starts(words: Column, marks: Column, posting: Posting) -> Column:
    """Places where the posting's phrase stands, from the places of indexed words."""
    (rare, offset), (other, other_offset) = posting.rare
    phrase = posting.notice.phrase.split()
    anchored = F.filter(marks, lambda i: (F.get(words, i) == rare) & (i >= offset))
    starts = F.transform(anchored, lambda i: i - offset)
    aligned = F.filter(starts, lambda s: F.get(words, s + other_offset) == other)
    return F.filter(aligned, lambda s: F.slice(words, s + 1, len(phrase)) == F.array(*map(F.lit, phrase)))


def _likeness(words: Column, starts: Column, notice: Notice) -> Column:
    """Greatest share of the usual wording that stands in its place around a phrase."""
    wording = notice.wording.split()
    phrase = notice.phrase.split()
    lead = next(i for i in range(len(wording)) if wording[i : i + len(phrase)] == phrase)

    def share(start: Column) -> Column:
        same = [F.when(_word(words, start + (i - lead)) == w, 1).otherwise(0) for i, w in enumerate(wording)]
        return sum(same[1:], same[0]) / F.lit(float(len(wording)))

    return F.array_max(F.transform(starts, share))


def scan(docs: DataFrame, notices: tuple[Notice, ...] = NOTICES) -> DataFrame:
    """Licence notices of every text, one row per input row, with doc_id.

    n_words: words in the text. n_base, first_word, last_word, base_labels: how often phrases of
    base notices stand there, the least and greatest place (from 0, null without any) and their
    labels. labels: labels of all notices found, sorted and comma-joined. score: greatest likeness
    to a usual wording, 0 without any. Null and empty texts have no words and no labels.
    """
    index = build_index(notices)
    rare = sorted({p.rare[0][0] for p in index})
    marks = F.array_compact(F.transform("words", lambda w, i: F.when(w.isin(rare), i)))
    marked = docs.select("doc_id", text_words(F.col("text")).alias("words")).withColumn("marks", marks)
    starts = [_starts(F.col("words"), F.col("marks"), p) for p in index]
    hit = F.size("marks") > 0
    none = F.array().cast("array<int>")
    found = marked.select(
        "doc_id", "words", F.size("words").cast("long").alias("n_words"),
        *[F.when(hit, s).otherwise(none).alias(f"s{k}") for k, s in enumerate(starts)],
    )

    def labels(base_only: bool) -> Column:
        named = [F.when(F.size(f"s{k}") > 0, F.lit(p.notice.label))
                 for k, p in enumerate(index) if p.notice.base or not base_only]
        return F.array_join(F.array_sort(F.array_distinct(F.array_compact(F.array(*named)))), ",")

    places = F.concat(*[F.col(f"s{k}") for k, p in enumerate(index) if p.notice.base])
    scores = [F.when(F.size(f"s{k}") > 0, _likeness(F.col("words"), F.col(f"s{k}"), p.notice)).otherwise(0.0)
              for k, p in enumerate(index)]
    return found.select(
        "doc_id", "n_words",
        F.size(places).cast("long").alias("n_base"),
        F.array_min(places).cast("long").alias("first_word"),
        F.array_max(places).cast("long").alias("last_word"),
        labels(True).alias("base_labels"),
        labels(False).alias("labels"),
        F.greatest(*scores).alias("score"),
    )


def scan_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices in every document of the collection."""
    return scan(documents(spark, folder).select("doc_id", "text"))
