"""Cutting documents into entries (blocks).

Scanning a text left to right, an entry starts at a start marker and its header runs to the
nearest end marker, even across another start marker; the scan then resumes after that end
marker. The body runs from the end marker to the first run of ten hyphens, or to the end of the
text, so without a separator it contains the following entries too.

The markers share no character, so that scan has a closed form over the text split at every end
marker into parts ``p0 .. pm``: part ``pi`` (``i < m``) yields an entry exactly when it contains a
start marker, its header is the text after the first start marker of ``pi``, and its body is the
text of the following parts (joined back with the end marker) up to the first part holding ten
hyphens. Everything is built from array functions and plain substring searches, so the cost is
linear in the text plus the size of the bodies produced; no regular expression scans a body.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagnotes.functions import text as T

_S, _E, _SEP = T.START_MARKER, T.END_MARKER, T.SEPARATOR


def _parts(text: Column) -> Column:
    return F.split(text, r"\Q" + _E + r"\E", -1)


def _indices_where(parts: Column, pred) -> Column:
    n = F.size(parts)
    return F.filter(F.sequence(F.lit(0), n - 1), lambda j: pred(F.get(parts, j)))


def _next_of(idx: Column) -> Column:
    """For every part up to the last in ``idx``, the first index of ``idx`` that is not before it.

    Built in one pass, so that an entry finds its stop without searching all stops of its file.
    """
    return F.flatten(F.transform(idx, lambda j, k: F.array_repeat(j, j - F.coalesce(F.get(idx, k - 1), F.lit(-1)))))


def _last_of(idx: Column, n: Column) -> Column:
    """For every part from the first in ``idx`` on, the last index of ``idx`` that is not behind it."""
    return F.flatten(F.transform(idx, lambda j, k: F.array_repeat(j, F.coalesce(F.get(idx, k + 1), n) - j)))


def _span(parts: Column, first: Column, count: Column) -> Column:
    """Parts ``first .. first+count-1`` (0-based) joined with the end marker."""
    return F.array_join(F.slice(parts, first + 1, F.greatest(count, F.lit(0))), _E)


def _body(parts: Column, i: Column, stops: Column, stop_at_next: bool) -> Column:
    """Raw body of the entry whose header sits in part ``i``."""
    n = F.size(parts)
    j = F.get(stops, i + 1)
    pj = F.get(parts, j)
    if stop_at_next:
        cut = F.least(
            F.nullif(F.locate(_SEP, pj), F.lit(0)), F.nullif(F.locate(_S, pj), F.lit(0))
        )
    else:
        cut = F.locate(_SEP, pj)
    head = F.substring(pj, F.lit(1), cut - 1)
    through = F.concat(_span(parts, i + 1, j - i - 1), F.when(j > i + 1, F.lit(_E)).otherwise(F.lit("")), head)
    return F.when(j.isNull(), _span(parts, i + 1, n - i - 1)).otherwise(through)


def _entries(text: Column, with_short: bool = False, with_cut: bool = False,
             stop_at_next: bool = False) -> Column:
    """Array of entry structs (header, content and optional extras), in text order."""
    parts = F.col("_parts")
    n = F.size(parts)
    seps = F.col("_seps")
    stops = F.col("_stops")

    def entry(p: Column, i: Column) -> Column:
        fields = [
            i.alias("i"),
            F.substring(p, F.locate(_S, p) + len(_S), F.length(p)).alias("header"),
            _body(parts, i, stops if stop_at_next else seps, stop_at_next).alias("content"),
        ]
        if with_short:
            fields.append(_body(parts, i, stops, True).alias("short_content"))
        if with_cut:
            # The line may begin parts before the entry and end parts behind the cut.
            j = F.get(seps, i + 1)
            ends = F.coalesce(F.get("_next_line", j + 1), n - 1)
            rest = _span(parts, j, ends - j + 1)
            after = F.substring(rest, F.locate(_SEP, rest), F.length(rest))
            begins = F.coalesce(F.get("_last_line", i - F.col("_first_line")), F.lit(0))
            before = F.concat(_span(parts, begins, i - begins + 1), F.lit(_E), fields[2])
            fields.append(
                F.when(j.isNotNull(),
                       F.concat(F.substring_index(before, "\n", -1), F.substring_index(after, "\n", 1)))
                .alias("cut_line")
            )
        return F.when(p.contains(_S) & (i < n - 1), F.struct(*fields))

    return F.filter(F.transform(parts, entry), lambda e: e.isNotNull())


def _explode_entries(documents: DataFrame, **opts) -> DataFrame:
    rest = [c for c in documents.columns if c != "text"]
    text = F.col("text")
    staged = documents.where(text.contains(_S) & text.contains(_E)).select(*rest, _parts(text).alias("_parts"))
    staged = staged.select(
        *rest,
        "_parts",
        _indices_where(F.col("_parts"), lambda p: p.contains(_SEP)).alias("_seps"),
        _indices_where(F.col("_parts"), lambda p: p.contains(_SEP) | p.contains(_S)).alias("_stops"),
        _indices_where(F.col("_parts"), lambda p: p.contains("\n")).alias("_lines"),
    ).select(
        *rest,
        "_parts",
        _next_of(F.col("_seps")).alias("_seps"),
        _next_of(F.col("_stops")).alias("_stops"),
        _next_of(F.col("_lines")).alias("_next_line"),
        _last_of(F.col("_lines"), F.size("_parts")).alias("_last_line"),
        F.get("_lines", F.lit(0)).alias("_first_line"),
    )
    return staged.select(*rest, F.posexplode(_entries(text, **opts)).alias("block_pos", "m")).select(
        *rest, F.col("block_pos").cast("int").alias("block_pos"), "m"
    )


def extract_blocks(documents: DataFrame, stop_at_next_block: bool = False) -> DataFrame:
    """One row per entry: ``block_pos`` (from 0), trimmed ``header`` and trimmed body ``content``.

    With ``stop_at_next_block`` a body also ends at the next start marker. Columns of
    ``documents`` other than ``text`` are carried along.
    """
    ex = _explode_entries(documents, stop_at_next=stop_at_next_block)
    rest = [c for c in ex.columns if c != "m"]
    return ex.select(
        *rest,
        T.strip_ws(F.col("m.header")).alias("header"),
        T.strip_ws(F.col("m.content")).alias("content"),
    )


def extract_blocks_both(documents: DataFrame) -> DataFrame:
    """Entries with both body forms: ``content`` (to the separator) and ``short_content``
    (also stopping at the next start marker)."""
    ex = _explode_entries(documents, with_short=True)
    rest = [c for c in ex.columns if c != "m"]
    return ex.select(
        *rest,
        T.strip_ws(F.col("m.header")).alias("header"),
        T.strip_ws(F.col("m.content")).alias("content"),
        T.strip_ws(F.col("m.short_content")).alias("short_content"),
    )


def body_cuts(documents: DataFrame) -> DataFrame:
    """Entries whose body ended at a run of ten hyphens, with the whole line holding the cut
    (without its line end)."""
    ex = _explode_entries(documents, with_cut=True)
    rest = [c for c in ex.columns if c != "m"]
    return ex.where(F.col("m.cut_line").isNotNull()).select(*rest, F.col("m.cut_line").alias("line"))
