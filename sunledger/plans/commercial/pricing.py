"""Plan pricing, price history and comparisons with utility tariffs."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sunledger.columns import (
    APPLIED_DISCOUNT,
    FEE,
    KWH,
    NOMINAL_DISCOUNT,
    PLAN_ID,
    TARIFF,
    PLAN_TERMS,
)
from sunledger.operators import history, measures
from sunledger.operators.cleaning import key_installations
from sunledger.operators.enrich import (
    TARIFF_PERIOD,
    attach_plan,
    attach_plants,
    join_summaries,
    semester_prices,
    semester_tariffs,
)
from sunledger.operators.monthly import (
    INSTALLATION_MONTH_KEY,
    VARIANCE_TABLES,
    monthly_totals,
    with_installation_month,
)
from sunledger.operators.ordering import OrderedGroups, agg_following
from sunledger.operators.scope import filter_year
from sunledger.operators.skew import lookup_join
from sunledger.operators.statement import join_plan_history
from sunledger.plans import defaults
from sunledger.sources.published import store
from sunledger.sources.tables import Source, Tables, load_table, load_tables
from sunledger.sources.workspace import resolve_job_folder, temporary_stages

_SALES_TABLES = ("beneficiaries", "plans", "plant_links", "plants", "tariffs")


def plan_versions(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Write the plan audit log as SCD Type 2 versions, each valid from one change of terms until the next."""
    with temporary_stages():
        versions = history.plan_versions(load_table(spark, "plan_history", source))
        return store(
            versions,
            f"{resolve_job_folder(spark, output, 'plan_versions')}/plan_versions",
        )


def resolve_plan_terms(spark: SparkSession, source: Source) -> DataFrame:
    """Build the price book: each plan's terms and unit price for every month in which a subscriber used it."""
    tables = load_tables(spark, source, *VARIANCE_TABLES)
    dated_readings = with_installation_month(
        tables.readings.where("mes_ano IS NOT NULL")
    )
    plan_months = (
        join_summaries(
            key_installations(tables.beneficiaries),
            dated_readings.select(*INSTALLATION_MONTH_KEY).distinct(),
        )
        .groupBy(PLAN_ID, "month_start")
        .agg(F.expr("count(*) AS subscribers"))
    )
    price_book = measures.with_unit_price(
        history.resolve_plan_terms(
            plan_months.join(join_plan_history(tables), PLAN_ID), "month_start"
        )
    )
    return price_book.select(
        PLAN_ID, "month_start", "subscribers", *PLAN_TERMS, "has_history", "valor_kwh"
    )


def _count_subscribers_by_plan_utility(tables: Tables) -> DataFrame:
    """Count distinct `subscribers` per plan and utility, and join the current plan terms."""
    subscriber_counts = (
        attach_plants(tables.beneficiaries, tables.plant_links, tables.plants)
        .groupBy(PLAN_ID, "id_concessionaria")
        .agg(F.expr("count(DISTINCT id_beneficiario) AS subscribers"))
    )
    return subscriber_counts.join(tables.plans, PLAN_ID)


def applied_discount(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each current plan's effective discount on every semester tariff of the utilities where it is sold."""
    tables = load_tables(spark, source, *_SALES_TABLES)
    plan_tariffs = lookup_join(
        _count_subscribers_by_plan_utility(tables),
        semester_tariffs(tables.tariffs),
        "id_concessionaria",
    )
    return measures.with_applied_discount(
        measures.with_unit_price(plan_tariffs)
    ).select(
        PLAN_ID, *TARIFF_PERIOD, NOMINAL_DISCOUNT, TARIFF, "valor_kwh", APPLIED_DISCOUNT
    )


def tariff_change_impact(spark: SparkSession, source: Source) -> DataFrame:
    """Count the subscribers who lose or gain their discount between consecutive semester tariffs."""
    tables = load_tables(spark, source, *_SALES_TABLES)
    previous_semester_window = (
        Window.partitionBy("id_concessionaria")
        .orderBy(F.expr("2L * ano + semester_no"))
        .rangeBetween(-1, -1)
    )
    tariff_changes = (
        semester_prices(tables.tariffs)
        .withColumn("old_price", F.max("price").over(previous_semester_window))
        .selectExpr(*TARIFF_PERIOD, "old_price", "price AS new_price")
        .where("old_price IS NOT NULL")
    )
    impact_counts = (
        lookup_join(
            _count_subscribers_by_plan_utility(tables).where(
                f"{KWH} > 0 AND {FEE} IS NOT NULL"
            ),
            tariff_changes,
            "id_concessionaria",
        )
        .selectExpr(
            "*",
            f"{FEE} < {KWH} * old_price AS was_cheaper",
            f"{FEE} < {KWH} * new_price AS is_cheaper",
        )
        .groupBy(*TARIFF_PERIOD)
        .agg(
            F.expr("sum(subscribers) AS subscribers"),
            F.expr(
                "sum(subscribers) FILTER (WHERE was_cheaper AND NOT is_cheaper) AS lost_discount"
            ),
            F.expr(
                "sum(subscribers) FILTER (WHERE is_cheaper AND NOT was_cheaper) AS gained_discount"
            ),
        )
    )
    return tariff_changes.join(impact_counts, TARIFF_PERIOD, "left").fillna(
        0, ["subscribers", "lost_discount", "gained_discount"]
    )


def best_fit_plan(
    spark: SparkSession, source: Source, *, year: int = defaults.CLOSED_YEAR
) -> DataFrame:
    """Find the cheapest current plan that covers each subscriber's mean monthly energy in `year`.

    Subscriber demand and plans are unioned and sorted by kWh. The best plan is then a running minimum over
    the plan rows that follow each demand row, which avoids a cross join of subscribers and plans.
    """
    tables = load_tables(spark, source, "beneficiaries", "readings", "plans")
    usage = (
        monthly_totals(filter_year(tables.readings, year))
        .groupBy("instalacao")
        .agg(
            F.expr(
                "IF(sum(total_kwh) > 0, (sum(total_kwh) - 1) DIV count(*) + 1, NULL) AS kwh"
            )
        )
        .where("kwh IS NOT NULL")
    )
    subscribers = attach_plan(
        key_installations(tables.beneficiaries), tables.plans, "left"
    )
    demand = join_summaries(subscribers, usage).selectExpr(
        "kwh", "false AS is_plan", "id_beneficiario", FEE
    )
    candidate_plans = tables.plans.where(f"{FEE} > 0 AND {KWH} > 0").selectExpr(
        f"{KWH} AS kwh",
        "true AS is_plan",
        f"struct({FEE} AS fee, -{KWH} AS minus_kwh, {PLAN_ID} AS id) AS offer",
    )
    ordered = OrderedGroups.of(
        demand.unionByName(candidate_plans, allowMissingColumns=True),
        [],
        ["kwh", "is_plan"],
    )
    return (
        ordered.running(best=agg_following("min", "offer"))
        .rows.where("NOT is_plan")
        .selectExpr(
            "id_beneficiario",
            "kwh AS needed_kwh",
            "best.id AS best_plan_id",
            "-best.minus_kwh AS best_kwh",
            "best.fee AS best_fee",
            f"{FEE} - best.fee AS monthly_saving",
        )
    )
