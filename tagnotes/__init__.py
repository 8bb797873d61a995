"""tagnotes: a Spark engine that turns a vault of tagged note files into searchable tables.

A note file holds entries made of a JSON header between two marker lines and a free-text body.
The package scans the files, cuts them into entries, sets invalid entries aside with a reason, and
merges the rest into three tables: records, tags and the links between them. On top of those tables
it offers search views, tag search, maintenance jobs, reports and streaming variants of the load.

Every operator is a function from DataFrames to DataFrames built from Spark's own column
expressions, so Catalyst plans the whole job and the work runs on the executors.
"""

from tagnotes.session import configure

__all__ = ["configure"]
