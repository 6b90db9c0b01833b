"""Derive each month's plan terms from the plan audit trail."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sunledger.columns import PLAN_ID, PLAN_TERMS
from sunledger.functions.periods import month_number, month_start
from sunledger.operators.ordering import (
    OrderedGroups,
    agg_following,
    agg_preceding,
    agg_cumulative,
)

_TERMS_SQL = ", ".join(PLAN_TERMS)
# Structs compare field by field, nulls first, so timestamp ties are broken by the highest kWh, fee and discount.
_LATEST_REVISION_SQL = f"max(struct(aud_ins_dttm, {_TERMS_SQL})) AS save"


def filter_valid_revisions(plan_history: DataFrame) -> DataFrame:
    """Keep the audit rows with a non-null plan ID and timestamp."""
    return plan_history.where(f"{PLAN_ID} IS NOT NULL AND aud_ins_dttm IS NOT NULL")


def get_latest_revisions(plan_history: DataFrame) -> DataFrame:
    """Return each plan's latest revision as the struct column `save`."""
    return (
        filter_valid_revisions(plan_history)
        .groupBy(PLAN_ID)
        .agg(F.expr(_LATEST_REVISION_SQL))
    )


def latest_plan_per_month(plan_history: DataFrame) -> DataFrame:
    """Return the latest revision per plan and calendar month, preserving null terms. Supports streaming input."""
    return (
        filter_valid_revisions(plan_history)
        .groupBy(PLAN_ID, month_start("aud_ins_dttm").alias("month_start"))
        .agg(F.expr(_LATEST_REVISION_SQL))
        .selectExpr(
            PLAN_ID,
            "month_start",
            *(f"save.{name}" for name in (*PLAN_TERMS, "aud_ins_dttm")),
        )
    )


def forward_fill_terms(monthly_revisions: DataFrame) -> DataFrame:
    """Forward-fill null terms in the output of `latest_plan_per_month` with the plan's last non-null value."""
    cumulative_window = (
        Window.partitionBy(PLAN_ID)
        .orderBy("month_start")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return monthly_revisions.withColumns(
        {
            term: F.last(term, ignorenulls=True).over(cumulative_window)
            for term in PLAN_TERMS
        }
    )


def attach_month_history(plans: DataFrame, monthly_revisions: DataFrame) -> DataFrame:
    """Add `saved_terms`: a chronological map from revision month to terms, or null if the plan has no history.

    The map has at most one entry per calendar month. It is joined to subscribers along with the plan, so
    readings can look up their month's terms without a second shuffle by plan.
    """
    terms_by_plan = monthly_revisions.groupBy(PLAN_ID).agg(
        F.expr(
            f"map_from_entries(sort_array(collect_list(struct(month_start, struct({_TERMS_SQL}))))) AS saved_terms"
        )
    )
    return plans.join(terms_by_plan, PLAN_ID, "left")


def forward_fill_months(plans: DataFrame) -> DataFrame:
    """Add `in_force` to the output of `attach_month_history`.

    The array holds the index of the effective `saved_terms` entry for each month from the first revision to the last.
    """
    months_sql = "map_keys(saved_terms)"
    duration_sql = (
        f"coalesce(int(months_between(get({months_sql}, entry + 1), month)), 1)"
    )
    repeated_indexes_sql = f"transform({months_sql}, (month, entry) -> array_repeat(entry, {duration_sql}))"
    return plans.withColumn("in_force", F.flatten(F.expr(repeated_indexes_sql)))


def resolve_plan_terms(
    df: DataFrame, date_col: str = "mes_ano", *, as_of: bool = False
) -> DataFrame:
    """Override the current terms with the non-null terms of the revision in the row's month, if there is one.

    With `as_of`, which requires `forward_fill_months`, use the latest revision in or before the row's month instead.
    `has_history` indicates whether a revision was found.
    """
    revision_terms = F.expr(f"saved_terms[trunc({date_col}, 'month')]")
    if as_of:
        month_offset = month_number(date_col) - month_number(
            "get(map_keys(saved_terms), 0)"
        )
        revision_index = F.get(
            "in_force",
            F.least(F.coalesce(month_offset, F.lit(-1)), F.array_size("in_force") - 1),
        )
        revision_terms = F.get(F.map_values("saved_terms"), revision_index)
    resolved_terms = {
        term: F.expr(f"coalesce(saved.{term}, {term})") for term in PLAN_TERMS
    }
    return (
        df.withColumn("saved", revision_terms)
        .withColumns({**resolved_terms, "has_history": F.expr("saved IS NOT NULL")})
        .drop("saved", "saved_terms", "in_force")
    )


def plan_versions(plan_history: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one row per interval in which a plan's terms were unchanged."""
    revisions = (
        filter_valid_revisions(plan_history)
        .groupBy(PLAN_ID, F.expr("aud_ins_dttm AS valid_from"))
        .agg(F.expr(f"max(struct({_TERMS_SQL})) AS terms"))
    )
    versions = (
        OrderedGroups.of(revisions, [PLAN_ID], ["valid_from"])
        .running(previous=agg_preceding("max", "struct(valid_from, terms)"))
        .where("previous.terms IS DISTINCT FROM terms")
        .running(
            version_no=agg_cumulative("sum", "1"),
            valid_to=agg_following("min", "valid_from"),
        )
    )
    return versions.rows.selectExpr(
        PLAN_ID, "int(version_no) AS version_no", "terms.*", "valid_from", "valid_to"
    )
