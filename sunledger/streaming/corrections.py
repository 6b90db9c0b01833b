"""Streaming jobs for the corrections feed, which can contain duplicate and out-of-order changes.

A change may be redelivered at any time, so there is no watermark and every change ID is retained in state.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sunledger.columns import QUARANTINE_REASON, RECEIVED_KWH
from sunledger.operators.cleaning import normalize_readings
from sunledger.operators.corrections import (
    is_backdated,
    validate_changes,
    standing_changes,
)
from sunledger.operators.monthly import INSTALLATION_MONTH_KEY
from sunledger.sources.tables import Source
from sunledger.sources.workspace import resolve_job_folder
from sunledger.streaming.runner import REPLAY_FEED, Feed, Sink, run_streams
from sunledger.streaming.tables import UpsertTable


def stream_reading_changes(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    feed: Feed = REPLAY_FEED,
) -> DataFrame:
    """Upsert the latest valid correction for each installation and month into `<output>/standing_changes`.

    Deletes remain as tombstones, so an older upsert cannot restore a month. Invalid changes go to `<output>/quarantine`.
    """
    folder = resolve_job_folder(spark, output, "stream_reading_changes")
    table = UpsertTable(spark, f"{folder}/standing_changes", INSTALLATION_MONTH_KEY)
    quarantine = UpsertTable(spark, f"{folder}/quarantine", ["change_id"])
    changes = feed.open(spark, "reading_changes", source, folder)
    latest_changes = normalize_readings(
        standing_changes(_deduplicate_changes(changes))
    ).selectExpr(
        *INSTALLATION_MONTH_KEY,
        "change_id",
        "changed_at",
        "change_type",
        f"IF(change_type = 'upsert', {RECEIVED_KWH}, NULL) AS {RECEIVED_KWH}",
        "change_count",
    )
    run_streams(
        folder,
        Sink("standing_changes", latest_changes, table.upsert, "update"),
        Sink(
            "quarantine",
            validate_changes(changes).where(f"{QUARANTINE_REASON} IS NOT NULL"),
            quarantine.upsert,
        ),
        every=feed.every,
    )
    return table.read()


def stream_change_activity(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    feed: Feed = REPLAY_FEED,
) -> DataFrame:
    """Maintain daily counts of corrections by type, and of backdated corrections, in `<output>/daily_counts`."""
    folder = resolve_job_folder(spark, output, "stream_change_activity")
    table = UpsertTable(spark, f"{folder}/daily_counts", ["change_day"])
    daily_counts = (
        validate_changes(
            _deduplicate_changes(feed.open(spark, "reading_changes", source, folder))
        )
        .withColumns(
            {"valid": F.isnull(QUARANTINE_REASON), "reaches_back": is_backdated()}
        )
        .groupBy(F.expr("date(changed_at) AS change_day"))
        .agg(
            F.expr("count(*) AS change_count"),
            F.expr("count_if(valid AND change_type = 'upsert') AS upserts"),
            F.expr("count_if(valid AND change_type = 'delete') AS deletes"),
            F.expr("count_if(NOT valid) AS invalid"),
            F.expr("count_if(valid AND reaches_back) AS backdated"),
        )
    )
    run_streams(
        folder,
        Sink("daily_counts", daily_counts, table.upsert, "update"),
        every=feed.every,
    )
    return table.read()


def _deduplicate_changes(changes: DataFrame) -> DataFrame:
    """Deduplicate by change ID, first within each Arrow batch because streaming has no map-side deduplication."""

    # Nested functions are serialized by value, so executors do not need this package installed.
    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(np.unique(batch["change_id"], return_index=True)[1])

    return changes.mapInArrow(deduplicate_batches, changes.schema).dropDuplicates(
        ["change_id"]
    )
