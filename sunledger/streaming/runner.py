"""Input sources, sinks and query execution for streaming jobs."""

import math
from collections.abc import Callable
from contextlib import ExitStack
from dataclasses import dataclass
from functools import reduce
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sunledger.session import build_stream_session
from sunledger.sources.deliveries import UNLIMITED_FILE_AGE_OPTIONS
from sunledger.sources.published import PublishedTable, create_empty_df
from sunledger.sources.schemas import SCHEMAS, to_ddl
from sunledger.sources.tables import Source, load_table
from sunledger.sources.workspace import temporary_stages

_BEFORE_FIRST_BATCH = -1


@dataclass(frozen=True)
class Feed:
    """Input configuration for a streaming job: new files, a replay of historical data, or both.

    New rows land as Parquet files under `<folder>/<table>/`. To backfill, the existing source table is replayed
    over `replay_batches` micro-batches. A job processes the available data and stops, unless `every` sets a
    trigger interval such as `"1 minute"` at which it keeps polling.
    """

    folder: str | None = None
    files_per_batch: int = 1000
    replay_batches: int = 0
    every: str | None = None

    def __post_init__(self):
        if self.folder is None and not self.replay_batches:
            raise ValueError("a feed needs a folder, a replay of history, or both")

    def open(
        self, spark: SparkSession, name: str, source: Source, job_folder: str
    ) -> DataFrame:
        """Open a source table as a streaming DataFrame with its declared schema."""
        file_limits = (
            {}
            if self.folder is None
            else {f"{self.folder}/{name}": self.files_per_batch}
        )
        if self.replay_batches:
            path, file_count = self._freeze_history(
                spark, name, source, f"{job_folder}/history/{name}"
            )
            file_limits[path] = max(1, math.ceil(file_count / self.replay_batches))
        session = build_stream_session(spark)
        # Column name casing may vary across input files.
        session.conf.set("spark.sql.caseSensitive", "false")
        options = {
            "format": "parquet",
            "schema": to_ddl(SCHEMAS[name]),
            "recursiveFileLookup": True,
            **UNLIMITED_FILE_AGE_OPTIONS,
        }
        streams = [
            session.readStream.load(path, maxFilesPerTrigger=limit, **options)
            for path, limit in file_limits.items()
        ]
        return reduce(DataFrame.union, streams)

    def _freeze_history(
        self, spark: SparkSession, name: str, source: Source, path: str
    ) -> tuple[str, int]:
        """Snapshot a source table once so that restarts see the same files. Returns the path and file count."""
        snapshot = PublishedTable(spark, path, ["batch"])
        if not snapshot.exists:
            batch_index = F.monotonically_increasing_id() % self.replay_batches
            snapshot.replace(
                load_table(spark, name, source).withColumn("batch", batch_index)
            )
        if not snapshot.version.folders:
            return f"{path}/write=*", 0
        return f"{path}/{snapshot.version.writes[0]}", len(snapshot.read().inputFiles())


REPLAY_FEED = Feed(replay_batches=3)


@dataclass(frozen=True)
class Sink:
    """A streaming DataFrame and the function that writes its micro-batches. The function must be idempotent."""

    name: str
    rows: DataFrame
    store: Callable[[DataFrame, int], None]
    mode: Literal["append", "update"] = "append"

    def take(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write a micro-batch and clean up its staged tables."""
        with temporary_stages():
            self.store(batch_df, batch_id)


def run_streams(job_folder: str, *sinks: Sink, every: str | None = None) -> None:
    """Run the sinks concurrently from their checkpoints until all queries finish or one fails."""
    trigger = {"processingTime": every} if every else {"availableNow": True}
    with ExitStack() as cleanup_stack:
        queries = []
        for sink in sinks:
            writer = (
                sink.rows.writeStream.foreachBatch(sink.take)
                .outputMode(sink.mode)
                .trigger(**trigger)
            )
            queries.append(
                writer.start(checkpointLocation=f"{job_folder}/checkpoints/{sink.name}")
            )
            cleanup_stack.callback(queries[-1].stop)
        active_queries = queries
        while active_queries:
            active_queries = [
                query for query in active_queries if not query.awaitTermination(1)
            ]
    for sink, query in zip(sinks, queries, strict=True):
        if not any(progress.numInputRows for progress in query.recentProgress):
            # Write an empty batch so that the output table exists even if the feed had no rows.
            sink.take(
                create_empty_df(sink.rows.sparkSession, sink.rows.schema),
                _BEFORE_FIRST_BATCH,
            )
