"""Merging a feed into a table batch by batch, with a commit log so a rerun resumes.

Batches are contiguous runs of feed files in fetch order (file names sort by fetch
hour). Each merge reads and rewrites only the buckets that hold articles of its batch, as a new
immutable version (``newsdex.sources.versioned``) that is committed only after its rows are
written, together with the names of the feed files in it. A later run takes only files that no committed version has, so a stop before
the commit or a second run changes nothing, and new files are taken in whenever they come.
Nothing is overwritten or deleted.
"""

from __future__ import annotations

from typing import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from newsdex.operators.versions import buckets_of, with_bucket
from newsdex.session import bounded_broadcast
from newsdex.sources.versioned import BucketedTable

Merge = Callable[[DataFrame, DataFrame], DataFrame]
Start = Callable[[DataFrame], DataFrame]


def feed_groups(files: DataFrame, n_batches: int, column: str = "src_file") -> list[tuple[str, str]]:
    """Contiguous (first file, last file) ranges that split feed files into at most
    ``n_batches`` batches. Only the ends of the ranges reach the driver."""
    tile = F.ntile(max(1, n_batches)).over(Window.orderBy(column))
    ends = (files.select(column).withColumn("tile", tile).groupBy("tile")
            .agg(F.min(column).alias("lo"), F.max(column).alias("hi")).orderBy("tile").collect())
    return [(r["lo"], r["hi"]) for r in ends]


def merge_in_batches(spark: SparkSession, rows: DataFrame, root: str, merge: Merge,
                     start: Start, n_batches: int = 4, column: str = "src_file",
                     stop_after: int | None = None) -> DataFrame:
    """Fold the feed files that are not in the table yet into it, some at a time.

    ``start`` makes table rows from a batch whose buckets are all new, ``merge`` folds a batch
    into the rows of its buckets. ``stop_after`` ends the run early after that many merges (a
    controlled stop); calling again takes the remaining files.
    """
    table = BucketedTable(spark, root)
    done = table.versions.latest_key() or 0
    files = rows.select(column).distinct()
    if done:
        known = bounded_broadcast(table.versions.parts())
        files = files.join(known, column, "left_anti")
        rows = rows.join(known, column, "left_anti")
    groups = feed_groups(files, n_batches, column)
    for lo, hi in groups[:stop_after]:
        inside = F.col(column).between(lo, hi)
        batch = rows.where(inside)
        state = table.read(buckets_of(batch))
        done += 1
        merged = start(batch) if state is None else merge(state, batch)
        table.write(done, with_bucket(merged), files.where(inside))
    whole = table.read()
    return start(rows.limit(0)) if whole is None else whole
