"""Statement checks: dropped readings, double counting and differences between the two pricing methods."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sunledger.columns import (
    FEE,
    KWH,
    READING_INSTALLATION,
    READING_COLUMNS,
    RECEIVED_KWH,
    VARIANCE,
)
from sunledger.functions.periods import month_start, semester_no
from sunledger.functions.pricing import quota_variance
from sunledger.operators.cleaning import key_installations, normalize_readings
from sunledger.operators.enrich import (
    attach_partner,
    attach_plan,
    attach_quota,
    linked_plants,
    join_summaries,
    semester_tariffs,
)
from sunledger.operators.history import resolve_plan_terms
from sunledger.operators.monthly import (
    INSTALLATION_MONTH_KEY,
    installation_month_energy,
)
from sunledger.operators.sizes import repartition_if_large
from sunledger.operators.skew import lookup_join, salted_join
from sunledger.operators.statement import (
    STATEMENT_TABLES,
    accepted,
    join_plan_history,
    price,
    price_readings,
    build_subscriptions,
)
from sunledger.sources.tables import Source, Tables, load_tables


def statement_drop_reasons(spark: SparkSession, source: Source) -> DataFrame:
    """Return the readings that produce no statement row, each with the first check that it fails.

    Subscription coverage is pre-aggregated per installation, so each reading joins to at most one row.
    This avoids join fan-out and a second aggregation.
    """
    tables = load_tables(spark, source, *STATEMENT_TABLES)
    coverage = _build_installation_coverage(tables).withColumnRenamed(
        "instalacao", READING_INSTALLATION
    )
    readings = salted_join(
        normalize_readings(tables.readings),
        coverage.hint("merge"),
        READING_INSTALLATION,
        "left",
    )
    reason_sql = f"""
        CASE WHEN has_plan IS NULL THEN 'no_subscriber'
             WHEN NOT has_plan THEN 'no_plan'
             WHEN NOT has_plant THEN 'no_plant'
             WHEN NOT has_partner THEN 'no_partner'
             WHEN quota_months IS NULL THEN 'no_tariff'
             WHEN {RECEIVED_KWH} IS NULL THEN 'unreadable'
             WHEN bit_get(quota_months, month(mes_ano)) = 0 THEN 'zero_quota'
        END AS reason"""
    return (
        readings.withColumn("semester_no", semester_no("mes_ano"))
        .withColumn(
            "quota_months", F.expr("priced_semesters[2 * year(mes_ano) + semester_no]")
        )
        .selectExpr(*READING_COLUMNS, reason_sql)
        .where("reason IS NOT NULL")
    )


def _build_installation_coverage(tables: Tables) -> DataFrame:
    """Return, per installation, flags for the checks that any subscriber passes and a map of semesters with a tariff.

    Each map value is a bitmask of calendar months, with a bit set if any priced subscription has a quota that month.
    """
    subscribers = attach_partner(
        key_installations(tables.beneficiaries), tables.partners, "left"
    )
    utilities = (
        linked_plants(tables.plant_links, tables.plants)
        .selectExpr("id_beneficiario", "id_concessionaria", "true AS linked")
        .distinct()
    )
    plans = join_plan_history(tables).withColumn("planned", F.lit(True))
    candidates = attach_plan(
        subscribers.join(utilities, "id_beneficiario", "left"), plans, "left"
    ).selectExpr(
        "*",
        "planned IS NOT NULL AS has_plan",
        "has_plan AND linked IS NOT NULL AS has_plant",
        "has_plant AND id_parceiros IS NOT NULL AS has_partner",
    )
    tariff_months = (
        semester_tariffs(tables.tariffs)
        .where("ano BETWEEN 1 AND 9999")
        .selectExpr(
            "*", "explode(sequence(6 * semester_no - 5, 6 * semester_no)) AS month"
        )
        .selectExpr(
            "id_concessionaria",
            "true AS has_partner",
            "2 * ano + semester_no AS semester",
            "make_date(ano, month, 1) AS mes_ano",
        )
    )
    flag_aggs = [
        F.expr(f"any({flag}) AS {flag}")
        for flag in ("has_plan", "has_plant", "has_partner")
    ]
    entries_sql = "collect_list(struct(semester, quota_months)) FILTER (WHERE semester IS NOT NULL)"
    return (
        resolve_plan_terms(
            lookup_join(
                candidates, tariff_months, ["id_concessionaria", "has_partner"], "left"
            )
        )
        .groupBy("instalacao", "semester")
        .agg(
            *flag_aggs,
            F.expr(
                f"bit_or(IF({KWH} = 0, 0, shiftleft(1, month(mes_ano)))) AS quota_months"
            ),
        )
        .groupBy("instalacao")
        .agg(*flag_aggs, F.expr(f"map_from_entries({entries_sql}) AS priced_semesters"))
    )


def double_counted_energy(spark: SparkSession, source: Source) -> DataFrame:
    """Find installation-months that appear more than once in the statement, and compute the excess energy.

    All readings of an installation-month fan out equally, so they are summed before pricing. Subscribers and plants
    are counted with `dense_rank`, as two distinct counts would triple the rows and shuffle them twice.
    """
    tables = load_tables(spark, source, *STATEMENT_TABLES)
    metered = installation_month_energy(tables.readings).selectExpr(
        "instalacao",
        "month_start AS mes_ano",
        "reading_count",
        f"total_kwh AS {RECEIVED_KWH}",
    )
    statement = accepted(
        price(join_summaries(build_subscriptions(tables), metered), tables.tariffs)
    )
    monthly_statement = statement.withColumnsRenamed(
        {"mes_ano": "month_start", RECEIVED_KWH: "metered_kwh"}
    )
    month_window = Window.partitionBy(*INSTALLATION_MONTH_KEY)
    return (
        repartition_if_large(monthly_statement, *INSTALLATION_MONTH_KEY)
        .withColumn("showings", F.count("*").over(month_window))
        .where("showings > 1")
        .withColumn(
            "subscriber_no",
            F.dense_rank().over(month_window.orderBy("id_beneficiario")),
        )
        .withColumn(
            "plant_no", F.dense_rank().over(month_window.orderBy("id_tbl_usina"))
        )
        .groupBy(*INSTALLATION_MONTH_KEY, "reading_count", "metered_kwh", "showings")
        .agg(
            F.expr("bigint(max(subscriber_no)) AS subscribers"),
            F.expr("bigint(max(plant_no)) AS plants"),
        )
        .selectExpr(
            *INSTALLATION_MONTH_KEY,
            "reading_count",
            "showings * reading_count AS statement_rows",
            "subscribers",
            "plants",
            "metered_kwh",
            "showings * metered_kwh AS stated_kwh",
            "(showings - 1) * metered_kwh AS excess_kwh",
        )
    )


def statement_version_diff(spark: SparkSession, source: Source) -> DataFrame:
    """Find subscriber-months where current terms with overrides and same-month history give different figures.

    Both statement versions join the same rows, so a single pass over the readings computes both pricings.
    """
    tables = load_tables(spark, source, *STATEMENT_TABLES, "quota_overrides")
    subscriptions = attach_quota(build_subscriptions(tables), tables.quota_overrides)
    subscriptions = subscriptions.selectExpr(
        "*", f"{KWH} AS plan_kwh", f"{FEE} AS plan_fee"
    )
    priced_readings = price_readings(
        tables.readings, subscriptions, tables.tariffs
    ).withColumns(
        {
            "month_start": month_start("mes_ano"),
            "quota_variance": quota_variance("quota_kwh", RECEIVED_KWH),
            "in_current": F.expr(
                f"{RECEIVED_KWH} IS NOT NULL AND plan_kwh IS DISTINCT FROM 0"
            ),
            "in_history": F.expr(
                f"{RECEIVED_KWH} IS NOT NULL AND {KWH} IS DISTINCT FROM 0"
            ),
        }
    )
    return (
        priced_readings.groupBy("id_beneficiario", "month_start")
        .agg(
            F.expr("max(plan_kwh) FILTER (WHERE in_current) AS current_kwh"),
            F.expr(f"max({KWH}) FILTER (WHERE in_history) AS history_kwh"),
            F.expr("max(plan_fee) FILTER (WHERE in_current) AS current_fee"),
            F.expr(f"max({FEE}) FILTER (WHERE in_history) AS history_fee"),
            F.expr(
                "sum(coalesce(quota_variance, 0)) FILTER (WHERE in_current) AS current_variance"
            ),
            F.expr(
                f"sum(coalesce({VARIANCE}, 0)) FILTER (WHERE in_history) AS history_variance"
            ),
        )
        .where(
            " OR ".join(
                f"current_{name} IS DISTINCT FROM history_{name}"
                for name in ("kwh", "fee", "variance")
            )
        )
    )
