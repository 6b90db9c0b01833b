"""Capture index, globally ordered by URL key and timestamp using an external merge sort.

Each task sorts its captures into runs of bounded length, which are staged. Splitters sampled from the runs
partition the key space into ranges of bounded size. Each range then merges its segment of every run with a loser tree.
Splitters also include the timestamp and page id, so the captures of a hot URL may span many ranges.
"""

import re
from bisect import bisect_right
from functools import partial
from itertools import pairwise
from urllib.parse import urlsplit

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sunledger.llm.arrays import run_offsets
from sunledger.llm.loser_tree import merge_runs
from sunledger.llm.tasks import Batches, map_batches, map_groups
from sunledger.operators.sizes import shuffle_partitions
from sunledger.operators.skew import lookup_join
from sunledger.sources.workspace import keeps_only_result, stage

_SORT_COLUMNS = ("url_key", "timestamp", "page_id")
_DERIVED_COLUMNS = (
    "url_key",
    "timestamp",
    "run",
    "key_range",
    "position",
    "capture_number",
    "ends_range",
    "earlier",
)
_SAMPLES_PER_RANGE = 16
_DEFAULT_PORTS = {"http": 80, "https": 443}
_WWW = re.compile(r"^www\d*\.")


def url_key(url: str) -> str:
    """A sort-friendly form of a URL, such as `com,example)/a?x=1&y=2`.

    The host is reversed and the parameters are sorted. Case, scheme, `www`, a default port, a final slash and the
    fragment are dropped. What has no readable host is only put in lower case.
    """
    url = url.strip().lower()
    try:
        parts = urlsplit(url)
        host, port = parts.hostname, parts.port
    except ValueError:
        return url
    if not host:
        return url
    host_key = ",".join(reversed(_WWW.sub("", host).strip(".").split(".")))
    if port not in (None, _DEFAULT_PORTS.get(parts.scheme)):
        host_key += f":{port}"
    query = "&".join(sorted(filter(None, parts.query.split("&"))))
    return f"{host_key}){parts.path.rstrip('/') or '/'}{'?' if query else ''}{query}"


@keeps_only_result
def index_captures(
    captures: DataFrame, run_length: int = 200_000, range_length: int = 100_000
) -> DataFrame:
    """Sort the output of `read_archives` by URL key, timestamp and page id, and number the captures per URL key.

    Drops the payload and adds `url_key`, `timestamp` (epoch microseconds) and `capture_number` (1-based), plus
    `key_range` and `position`, which together define the global order. Existing columns with these names are
    overwritten. A null URL is treated as empty and a null timestamp as the epoch; rows with a null page id are
    dropped. Rows that tie on all three sort keys are kept in arbitrary order. Empty input produces empty output.
    """
    spark = captures.sparkSession
    entries_df = captures.drop("payload", *_DERIVED_COLUMNS).where(
        "page_id IS NOT NULL"
    )
    base_ddl = f"{entries_df.schema.toDDL()}, url_key string, timestamp long"
    runs_df = stage(
        map_batches(
            entries_df,
            partial(_sort_runs, length=run_length),
            f"{base_ddl}, run long, position long",
        )
    )

    splitters = spark.sparkContext.broadcast(
        _compute_range_bounds(runs_df, range_length)
    )
    ranged_df = map_batches(
        runs_df,
        partial(_assign_ranges, splitters=splitters),
        f"{runs_df.schema.toDDL()}, key_range int",
    )
    merged_ddl = f"{base_ddl}, key_range int, position long, capture_number long, ends_range boolean"
    merged_df = stage(map_groups(_merge_range, merged_ddl, "key_range", ranged_df))

    # Only the last URL key in a range can continue into the next range.
    offsets_df = merged_df.where("ends_range").selectExpr(
        "url_key",
        "key_range + 1 AS key_range",
        "sum(capture_number) OVER (PARTITION BY url_key ORDER BY key_range) AS earlier",
    )
    numbered_df = lookup_join(
        merged_df, stage(offsets_df), ["url_key", "key_range"], "left"
    )
    numbered_df = numbered_df.withColumn(
        "capture_number", F.expr("capture_number + coalesce(earlier, 0)")
    )
    return numbered_df.drop("earlier", "ends_range")


def _sort_runs(batches: Batches, length: int) -> Batches:
    chunks = (
        batch[start : start + length]
        for batch in batches
        for start in range(0, len(batch), length)
    )
    for run_idx, first_chunk in enumerate(chunks):
        buffer = [first_chunk]
        while (
            sum(map(len, buffer)) < length and (chunk := next(chunks, None)) is not None
        ):
            buffer.append(chunk)
        run = pa.Table.from_batches(buffer)
        run = run.append_column(
            "url_key", pa.array([url_key(url or "") for url in run["url"].to_pylist()])
        )
        run = run.append_column(
            "timestamp", run["fetched_at"].cast(pa.int64()).fill_null(0)
        )
        run = run.sort_by([(column, "ascending") for column in _SORT_COLUMNS])
        run = run.append_column(
            "run", pa.repeat(TaskContext.get().partitionId() << 32 | run_idx, len(run))
        )
        yield from run.append_column(
            "position", pa.array(np.arange(len(run)))
        ).to_batches()


def _compute_range_bounds(runs_df: DataFrame, range_length: int) -> list[tuple]:
    """Return the lower bound of each range after the first. Bounds are actual keys, so these ranges are never empty."""
    n_rows = runs_df.count()
    n_ranges = max(-(-n_rows // range_length), shuffle_partitions(runs_df.sparkSession))
    sample_df = runs_df.select(*_SORT_COLUMNS).sample(
        min(1.0, n_ranges * _SAMPLES_PER_RANGE / max(n_rows, 1)), seed=0
    )
    return sorted(set(map(tuple, sample_df.collect())))[
        _SAMPLES_PER_RANGE::_SAMPLES_PER_RANGE
    ]


def _keys(rows: pa.Table | pa.RecordBatch) -> list[tuple]:
    return list(
        zip(*(rows[column].to_pylist() for column in _SORT_COLUMNS), strict=True)
    )


def _assign_ranges(batches: Batches, splitters: Broadcast) -> Batches:
    for batch in batches:
        range_ids = [bisect_right(splitters.value, key) for key in _keys(batch)]
        yield batch.append_column("key_range", pa.array(range_ids, pa.int32()))


def _merge_range(rows: pa.Table) -> pa.Table:
    # A shuffle does not preserve row order, so re-sort each run's segment by position.
    rows = rows.sort_by([("run", "ascending"), ("position", "ascending")])
    entries = [(key, row_idx) for row_idx, key in enumerate(_keys(rows))]
    run_bounds = pairwise(run_offsets(rows["run"].to_numpy()))
    sorted_indices = [
        row_idx
        for _, row_idx in merge_runs(entries[start:stop] for start, stop in run_bounds)
    ]
    merged = rows.take(sorted_indices).drop_columns(["run", "position"])

    position = np.arange(len(merged))
    url_offsets = run_offsets(merged["url_key"].to_numpy())
    new_columns = {
        "position": position,
        "capture_number": position
        + 1
        - np.repeat(url_offsets[:-1], np.diff(url_offsets)),
        "ends_range": position == position[-1],
    }
    return pa.table(
        dict(zip(merged.column_names, merged.columns, strict=True)) | new_columns
    )
