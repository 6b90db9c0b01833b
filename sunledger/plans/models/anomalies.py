"""Rank accounts by anomaly score."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sunledger.columns import FEE, KWH, PLAN_ID, RECEIVED_KWH
from sunledger.operators.cleaning import key_installations
from sunledger.operators.corrections import is_backdated, validate_changes
from sunledger.operators.enrich import attach_plan, attach_quota
from sunledger.operators.history import filter_valid_revisions
from sunledger.operators.monthly import (
    INSTALLATION_MONTH_KEY,
    VARIANCE_TABLES,
    normalize_valid_readings,
    with_installation_month,
)
from sunledger.operators.ordering import OrderedGroups, agg_cumulative
from sunledger.operators.skew import salted_join
from sunledger.operators.statement import accepted
from sunledger.sources.tables import Source, Tables, load_tables
from sunledger.sources.workspace import stage

# Each signal is 0 or null for a normal account; higher values are more anomalous.
_SIGNALS = {
    "unreadable_readings": "unreadable / readings",
    "negative_readings": "negative / readings",
    "repeated_readings": "readings / months - 1",
    "energy_spike": "ln(try_divide(highest_kwh, usual_kwh))",
    "energy_far_from_quota": "abs(ln(try_divide(usual_kwh, quota_kwh)))",
    "many_corrections": "corrections / (coalesce(months, 0) + 12)",
    "deleted_months": "deletes",
    "backdated_corrections": "backdated",
    "override_far_from_plan": f"abs(ln(try_divide(kwh_override + 1D, {KWH} + 1D)))",
    "many_plan_edits": "saves",
    "fee_swings": "ln(highest_fee / lowest_fee)",
}
# Log-scale buckets, each about 20% wide, with at most 200 buckets per signal.
_LOG_BUCKET_SQL = (
    "IF(value > 0, least(greatest(floor(4 * log2(value)), -99), 99), -100)"
)
# A signal is listed as a reason if its tail probability is below this threshold.
_REASON_SHARE = 0.05


def suspicious_accounts(spark: SparkSession, source: Source) -> DataFrame:
    """Rank all subscribers by an anomaly score combining readings, corrections, quota overrides and plan edits.

    The score sums each signal's negative log tail probability, the fraction of accounts with at least as high
    a value (Li et al., "ECOD", IEEE TKDE 2022). The method needs no labels or feature scaling, and it is
    interpretable: `reasons` lists an account's rare signals, rarest first.
    """
    tables = load_tables(
        spark, source, *VARIANCE_TABLES, "reading_changes", "quota_overrides"
    )
    key_cols = ["id_beneficiario", "instalacao"]
    signal_exprs = (f"double({expr}) AS {name}" for name, expr in _SIGNALS.items())
    accounts = stage(
        _build_account_metrics(tables).selectExpr(*key_cols, *signal_exprs)
    )
    bucketed_signals = accounts.unpivot(
        key_cols, list(_SIGNALS), "signal", "value"
    ).withColumn("level", F.expr(_LOG_BUCKET_SQL))

    signal_window = Window.partitionBy("signal")
    tail_prob = F.sum("count").over(signal_window.orderBy(F.desc("level"))) / F.sum(
        "count"
    ).over(signal_window)
    tail_lookup = (
        bucketed_signals.groupBy("signal", "level")
        .count()
        .select("signal", "level", tail_prob.alias("share"))
    )
    # Safe to broadcast: the lookup has one row per signal and bucket, regardless of the number of accounts.
    scored = (
        bucketed_signals.join(F.broadcast(tail_lookup), ["signal", "level"])
        .groupBy(*key_cols)
        .agg(F.expr("sort_array(collect_list(struct(share, signal))) AS evidence"))
        .selectExpr(
            *key_cols,
            "reduce(evidence.share, 0D, (total, share) -> total + ln(share)) AS log_share",
            f"filter(evidence, item -> item.share < {_REASON_SHARE}).signal AS reasons",
        )
    )
    ranked = OrderedGroups.of(scored, [], ["log_share", "id_beneficiario"]).running(
        place=agg_cumulative("sum", "1")
    )
    return ranked.rows.selectExpr(
        *key_cols, "place", "abs(log_share) AS score", "reasons"
    )


def _build_account_metrics(tables: Tables) -> DataFrame:
    reading_stats = (
        normalize_valid_readings(tables.readings)
        .groupBy(*INSTALLATION_MONTH_KEY)
        .agg(
            F.expr("count(*) AS readings"),
            F.expr(f"count_if({RECEIVED_KWH} IS NULL) AS unreadable"),
            F.expr(f"count_if({RECEIVED_KWH} < 0) AS negative"),
            F.expr(f"sum(double({RECEIVED_KWH})) AS kwh"),
        )
        .groupBy("instalacao")
        .agg(
            F.expr("count(*) AS months"),
            F.expr("sum(readings) AS readings"),
            F.expr("sum(unreadable) AS unreadable"),
            F.expr("sum(negative) AS negative"),
            F.expr("median(kwh) AS usual_kwh"),
            F.expr("max(kwh) AS highest_kwh"),
        )
    )
    correction_stats = (
        with_installation_month(
            accepted(validate_changes(tables.reading_changes.distinct()))
        )
        .groupBy("instalacao")
        .agg(
            F.expr("count(*) AS corrections"),
            F.expr("count_if(change_type = 'delete') AS deletes"),
            F.count_if(is_backdated()).alias("backdated"),
        )
    )
    revision_stats = (
        filter_valid_revisions(tables.plan_history)
        .groupBy(PLAN_ID)
        .agg(
            F.expr("count(*) AS saves"),
            F.expr(f"max({FEE}) AS highest_fee"),
            F.expr(f"min({FEE}) FILTER (WHERE {FEE} > 0) AS lowest_fee"),
        )
    )
    subscribers = attach_plan(
        key_installations(tables.beneficiaries),
        tables.plans.join(revision_stats, PLAN_ID, "left"),
        "left",
    )
    installation_stats = reading_stats.join(correction_stats, "instalacao", "full")
    return salted_join(
        attach_quota(subscribers, tables.quota_overrides),
        installation_stats,
        "instalacao",
        "left",
    )
