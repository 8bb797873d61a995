"""Near duplicates against brute force, and tag suggestions on held-out records."""

from __future__ import annotations

import datetime as dt
import itertools
import math
import random
from tagnotes.operators.joins import pairs_within
from tagnotes.schemas import RECORDS

TS = dt.datetime(2025, 1, 1)


def _records(spark, bodies):
    return spark.createDataFrame(
        [(i + 1, f"t{i}", "s", b, [], TS, [], True) for i, b in enumerate(bodies)], RECORDS)


def test_pairs_within_split_groups_give_every_pair_once(spark):
    # One hot group of 23 members (a repeated id among them), two small groups, one singleton.
    rows = [("hot", i) for i in range(23)] + [("hot", 5), ("p", 100), ("p", 101), ("p", 102),
                                               ("q", 200), ("q", 201), ("lone", 300)]
    df = spark.createDataFrame(rows, "k string, id bigint")
    got = sorted((r.k, r.a, r.b) for r in pairs_within(df, ["k"], "id", block=4).collect())
    want = sorted(
        (k, min(x, y), max(x, y))
        for (k, x), (kk, y) in itertools.combinations(rows, 2)
        if k == kk and x != y
    )
    assert got == want
