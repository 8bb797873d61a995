"""Small builders for test inputs."""

from __future__ import annotations

import datetime as dt
import json

from tagnotes.schemas import FILES

S, E, SEP = "<<<<.<<<<.<<<<", ">>>>.>>>>.>>>>", "----------"
T0 = dt.datetime(2024, 1, 1)


def header(**fields) -> str:
    base = {"echoToken": "t1", "summary": "s", "tags": ["a"], "resources": []}
    base.update(fields)
    return json.dumps({k: v for k, v in base.items() if v is not _ABSENT}, ensure_ascii=False)


class _Absent:
    pass


_ABSENT = _Absent()
ABSENT = _ABSENT


def entry(h: str, body: str = "body", sep: bool = True) -> str:
    return f"{S}\n{h}\n{E}\n{body}\n" + (f"{SEP}\n" if sep else "")


def files_df(spark, items):
    """items: list of (path, text or bytes[, modification_time])."""
    rows = []
    for i, it in enumerate(items):
        path, content = it[0], it[1]
        ts = it[2] if len(it) > 2 else T0 + dt.timedelta(minutes=i)
        data = content.encode("utf-8") if isinstance(content, str) else content
        rows.append((path, ts, len(data), bytearray(data)))
    return spark.createDataFrame(rows, FILES)


def steps_above_pairs(df) -> list[str]:
    """The plan's steps between the result and the first join that pairs searches with records."""
    plan = df._jdf.queryExecution().executedPlan().toString().splitlines()
    return plan[:next(i for i, step in enumerate(plan) if "Join" in step and "_salt" in step)]
