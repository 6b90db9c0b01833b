"""Build the energy-credit statement by joining readings to subscribers, plan terms, plants and tariffs.

The readings table is by far the largest. Subscription data is therefore joined first, at the scale of the
subscriber table, so the readings can be parsed into narrow rows and shuffled only once.
"""

from collections.abc import Sequence
from enum import Enum, auto

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sunledger.columns import (
    KWH,
    KWH_TEXT_COLUMNS,
    QUARANTINE_REASON,
    RECEIVED_KWH,
    STATEMENT_COLUMNS,
)
from sunledger.operators.cleaning import (
    key_installations,
    label_periods,
    normalize_readings,
)
from sunledger.operators.enrich import (
    attach_partner,
    attach_plan,
    attach_plants,
    attach_quota,
    attach_tariff,
    join_readings,
)
from sunledger.operators.history import (
    attach_month_history,
    forward_fill_terms,
    forward_fill_months,
    latest_plan_per_month,
    resolve_plan_terms,
)
from sunledger.operators.measures import (
    with_applied_discount,
    with_contract_variance,
    with_unit_price,
    with_override_variance,
)
from sunledger.sources.tables import Tables

SUBSCRIPTION_TABLES = (
    "beneficiaries",
    "plans",
    "plant_links",
    "plants",
    "partners",
    "tariffs",
)
STATEMENT_TABLES = (*SUBSCRIPTION_TABLES, "readings", "plan_history")
CURRENT_STATEMENT_TABLES = (*SUBSCRIPTION_TABLES, "readings", "quota_overrides")


class PricingMode(Enum):
    """The version of the plan terms used to price a reading."""

    CURRENT = auto()
    """Use the current terms and apply the subscriber's quota override to the variance."""
    SAME_MONTH = auto()
    """Use the latest terms saved in the reading's month, falling back to the current terms."""
    AS_OF = auto()
    """Use the latest terms as of the end of the reading's month, falling back to the current terms."""


def join_plan_history(
    tables: Tables, pricing: PricingMode = PricingMode.SAME_MONTH
) -> DataFrame:
    """Join the current plans to the history required by the pricing mode."""
    if pricing is PricingMode.CURRENT:
        return tables.plans
    latest_terms = latest_plan_per_month(tables.plan_history)
    if pricing is PricingMode.AS_OF:
        return forward_fill_months(
            attach_month_history(tables.plans, forward_fill_terms(latest_terms))
        )
    return attach_month_history(tables.plans, latest_terms)


def build_subscriptions(
    tables: Tables, pricing: PricingMode = PricingMode.SAME_MONTH
) -> DataFrame:
    """Return one row per subscriber and plant link, enriched with partner, plant and plan.

    This join order lets each join detect hot keys from a source table, so detection needs no staging.
    Partners are broadcast last to keep their names out of the earlier shuffles.
    """
    subscribers = attach_plan(
        key_installations(tables.beneficiaries), join_plan_history(tables, pricing)
    )
    if pricing is PricingMode.CURRENT:
        subscribers = attach_quota(subscribers, tables.quota_overrides)
    return attach_partner(
        attach_plants(subscribers, tables.plant_links, tables.plants), tables.partners
    )


def price(
    matched_readings: DataFrame,
    tariffs: DataFrame,
    pricing: PricingMode = PricingMode.SAME_MONTH,
) -> DataFrame:
    """Compute statement rows from dated energy readings already joined to subscriptions.

    Invalid rows are retained and flagged with a `quarantine_reason`.
    """
    if pricing is PricingMode.CURRENT:
        rows = with_override_variance(matched_readings)
    else:
        rows = with_contract_variance(
            resolve_plan_terms(matched_readings, as_of=pricing is PricingMode.AS_OF)
        )
    rows = with_applied_discount(
        with_unit_price(attach_tariff(label_periods(rows), tariffs))
    )
    reason_expr = f"CASE WHEN {RECEIVED_KWH} IS NULL THEN 'unreadable' WHEN {KWH} = 0 THEN 'zero_quota' END"
    return rows.withColumn(QUARANTINE_REASON, F.expr(reason_expr))


def price_readings(
    readings: DataFrame,
    subscriptions: DataFrame,
    tariffs: DataFrame,
    pricing: PricingMode = PricingMode.SAME_MONTH,
) -> DataFrame:
    """Compute statement rows from raw readings. Only unparseable rows keep their raw kWh strings, for quarantine."""
    raw_kwh_exprs = {
        name: F.expr(f"IF({RECEIVED_KWH} IS NULL, {name}, NULL)")
        for name in KWH_TEXT_COLUMNS
    }
    return price(
        join_readings(
            subscriptions, normalize_readings(readings).withColumns(raw_kwh_exprs)
        ),
        tariffs,
        pricing,
    )


def build_flagged_statement(
    tables: Tables, pricing: PricingMode = PricingMode.SAME_MONTH
) -> DataFrame:
    """Build the statement, including rows flagged for quarantine."""
    return price_readings(
        tables.readings, build_subscriptions(tables, pricing), tables.tariffs, pricing
    )


def select_storage_columns(
    rows: DataFrame, columns: Sequence[str] = STATEMENT_COLUMNS
) -> DataFrame:
    """Select the statement columns, plus the raw kWh strings and quarantine reason."""
    return rows.selectExpr(*columns, *KWH_TEXT_COLUMNS, QUARANTINE_REASON)


def accepted(rows: DataFrame) -> DataFrame:
    """Filter out rows flagged for quarantine."""
    return rows.where(f"{QUARANTINE_REASON} IS NULL")


def statement(
    tables: Tables, pricing: PricingMode = PricingMode.SAME_MONTH
) -> DataFrame:
    """Build the statement, excluding rows flagged for quarantine."""
    return accepted(build_flagged_statement(tables, pricing))
