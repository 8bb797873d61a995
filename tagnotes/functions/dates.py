"""Resource dates and timestamp re-dating."""

from __future__ import annotations

import functools
import sys
import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# A resource names a date when it is exactly yyyy-MM-dd written with decimal digits of any script.
DATE_SHAPE = r"\A\p{Nd}{4}-\p{Nd}{2}-\p{Nd}{2}\z"


@functools.lru_cache(maxsize=1)
def _digit_translation() -> tuple[str, str]:
    """Every Unicode decimal digit and its ASCII value, derived from the Unicode database."""
    src, dst = [], []
    for cp in range(sys.maxunicode + 1):
        ch = chr(cp)
        if cp > 0x7F and unicodedata.category(ch) == "Nd":
            src.append(ch)
            dst.append(str(unicodedata.decimal(ch)))
    return "".join(src), "".join(dst)


def ascii_digits(col: Column) -> Column:
    """Replace decimal digits of any script by their ASCII form."""
    src, dst = _digit_translation()
    return F.translate(col, src, dst)


def parse_resource_date(value: Column) -> Column:
    """The date a single resource names, or null.

    The value must be exactly four digits, hyphen, two digits, hyphen, two digits, and a real
    proleptic Gregorian date from year 0001 on.
    """
    norm = ascii_digits(value)
    return F.when(
        value.rlike(DATE_SHAPE) & (F.substring(norm, 1, 4) != "0000"),
        F.try_to_date(norm, "yyyy-MM-dd"),
    )


def first_resource_date(resources: Column) -> Column:
    """The first element of an array of resources that names a date, by position."""
    dates = F.transform(resources, parse_resource_date)
    return F.get(F.filter(dates, lambda d: d.isNotNull()), 0)


def rebase(ts: Column, day: Column) -> Column:
    """Move a timestamp to another date, keeping its UTC time of day; a null date keeps it."""
    moved = F.timestamp_add("DAY", F.datediff(day, F.to_date(ts)), ts)
    return F.when(day.isNull(), ts).otherwise(moved)
