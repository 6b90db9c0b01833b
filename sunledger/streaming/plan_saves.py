"""Streaming jobs for plan revisions. Late data is never dropped."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sunledger.columns import FEE, PLAN_ID
from sunledger.operators.history import filter_valid_revisions, latest_plan_per_month
from sunledger.sources.tables import Source
from sunledger.sources.workspace import resolve_job_folder
from sunledger.streaming.runner import REPLAY_FEED, Feed, Sink, run_streams
from sunledger.streaming.tables import DELETED_COLUMN, UpsertTable


def stream_plan_terms(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    feed: Feed = REPLAY_FEED,
) -> DataFrame:
    """Upsert the latest revision for each plan and month into `<output>/plan_terms`. State holds one row per key."""
    folder = resolve_job_folder(spark, output, "stream_plan_terms")
    table = UpsertTable(spark, f"{folder}/plan_terms", [PLAN_ID, "month_start"])
    terms = latest_plan_per_month(feed.open(spark, "plan_history", source, folder))
    run_streams(
        folder, Sink("plan_terms", terms, table.upsert, "update"), every=feed.every
    )
    return table.read()


def stream_plan_edit_sessions(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    feed: Feed = REPLAY_FEED,
    gap_minutes: int = 30,
) -> DataFrame:
    """Sessionize plan revisions into `<output>/sessions`. A late revision may extend or merge sessions.

    Spark's session windows need a watermark to emit updates and would drop late revisions. The output table
    serves as the state instead: each micro-batch is merged with the existing sessions of the affected plans.
    """
    folder = resolve_job_folder(spark, output, "stream_plan_edit_sessions")
    table = UpsertTable(spark, f"{folder}/sessions", [PLAN_ID, "first_save"])

    def upsert_sessions(revisions: DataFrame, batch_id: int) -> None:
        intervals = _preaggregate_saves(revisions, gap_minutes).withColumn(
            "stored", F.lit(False)
        )
        if table.exists:
            intervals = intervals.unionByName(
                table.read(revisions.select(PLAN_ID).distinct()).withColumn(
                    "stored", F.lit(True)
                )
            )
        table.upsert(_compute_session_changes(intervals, gap_minutes), batch_id)

    run_streams(
        folder,
        Sink(
            "sessions",
            feed.open(spark, "plan_history", source, folder),
            upsert_sessions,
        ),
        every=feed.every,
    )
    return table.read()


def _preaggregate_saves(revisions: DataFrame, gap_minutes: int) -> DataFrame:
    """Aggregate revisions into time buckets no longer than the session gap, so each falls within one session.

    This bounds the rows per plan by the number of time buckets, regardless of how many revisions it has.
    """
    time_bucket = F.expr(
        f"(60 * hour(aud_ins_dttm) + minute(aud_ins_dttm)) DIV {gap_minutes:d} AS slot"
    )
    return (
        filter_valid_revisions(revisions)
        .groupBy(PLAN_ID, F.expr("date(aud_ins_dttm) AS day"), time_bucket)
        .agg(
            F.expr("min(aud_ins_dttm) AS first_save"),
            F.expr("max(aud_ins_dttm) AS last_save"),
            F.expr("count(*) AS saves"),
            F.expr(f"min({FEE}) AS min_fee"),
            F.expr(f"max({FEE}) AS max_fee"),
        )
        .drop("day", "slot")
    )


def _compute_session_changes(intervals: DataFrame, gap_minutes: int) -> DataFrame:
    """Return upserts for new or changed sessions, and deletes for the existing sessions merged into them."""
    plan_window = Window.partitionBy(PLAN_ID).orderBy("first_save")
    max_previous_end = F.max("last_save").over(
        plan_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    sessions = (
        intervals.withColumn(
            "opens",
            F.col("first_save")
            > max_previous_end + F.expr(f"INTERVAL {gap_minutes:d} MINUTES"),
        )
        .withColumn("session", F.count_if("opens").over(plan_window))
        .groupBy(PLAN_ID, "session")
        .agg(
            F.expr("min(first_save) AS start"),
            F.expr("max(last_save) AS last_save"),
            F.expr("sum(saves) AS saves"),
            F.expr("min(min_fee) AS min_fee"),
            F.expr("max(max_fee) AS max_fee"),
            F.expr("collect_list(first_save) FILTER (WHERE stored) AS absorbed"),
            F.expr("every(stored) AS unchanged"),
        )
    )
    return (
        sessions.where("NOT unchanged")
        .withColumn(
            "first_save", F.expr("explode(array_union(array(start), absorbed))")
        )
        .selectExpr(
            PLAN_ID,
            "first_save",
            "last_save",
            "saves",
            "min_fee",
            "max_fee",
            f"first_save <> start AS {DELETED_COLUMN}",
        )
    )
