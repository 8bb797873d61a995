"""Several loads of the same files."""

from __future__ import annotations

from helpers import entry, files_df, header
from tagnotes.plans.load import judged_blocks, judged_for_loads
from tagnotes.sources.files import filter_files
from tagnotes.sources.tables import LoadSettings


def test_loads_of_the_same_files_share_the_text_work(spark, scratch):
    two = entry(header(), sep=False) + entry(header(echoToken="t2"))
    files = files_df(spark, [("v/s/a/x.md", two), ("v/s/logs/y.txt", two), ("v/s/a/.z.md", entry(header())), ("v/s/a/w.bak", two)])
    loads = [LoadSettings(1, 0), LoadSettings(2, 0, "txt", include_hidden=True), LoadSettings(3, 0, "*", ("logs",)),
             LoadSettings(4, 0, "md", include_hidden=True, stop_at_next_block=True)]
    judged = judged_for_loads(files, loads, scratch)
    assert sorted(judged) == [False, True]
    for load in loads:
        mine = filter_files(judged[load.stop_at_next_block], load)
        got, wanted = (sorted(map(tuple, df.select("path", "block_pos", "content").collect())) for df in (mine, judged_blocks(files, load)))
        assert got == wanted != []
