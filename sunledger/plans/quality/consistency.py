"""Consistency checks across the source tables."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sunledger.columns import (
    FEE,
    KWH,
    NOMINAL_DISCOUNT,
    PLAN_ID,
    READING_INSTALLATION,
    TARIFF,
    GENERATING_UNIT,
)
from sunledger.functions.periods import semester_no
from sunledger.operators.cleaning import key_installations
from sunledger.operators.enrich import (
    TARIFF_PERIOD,
    attach_plants,
    join_summaries,
    semester_tariffs,
)
from sunledger.operators.history import get_latest_revisions
from sunledger.operators.reports import REPORT_TABLES
from sunledger.sources.tables import Source, load_tables

# (child table, foreign key column, parent table, referenced column)
_FOREIGN_KEYS = (
    ("readings", READING_INSTALLATION, "beneficiaries", "instalacao"),
    ("beneficiaries", PLAN_ID, "plans", PLAN_ID),
    ("beneficiaries", "tbl_parceiro_id_parceiros", "partners", "id_parceiros"),
    (
        "plant_links",
        "tbl_beneficiario_id_beneficiario",
        "beneficiaries",
        "id_beneficiario",
    ),
    ("plant_links", "tbl_usina_id_tbl_usina", "plants", "id_tbl_usina"),
    ("plan_history", PLAN_ID, "plans", PLAN_ID),
    ("quota_overrides", "id_beneficiario", "beneficiaries", "id_beneficiario"),
    ("plants", "tbl_concessionaria_id_concessionaria", "tariffs", "id_concessionaria"),
    ("generation", GENERATING_UNIT, "plants", GENERATING_UNIT),
)


def broken_references(spark: SparkSession, source: Source) -> DataFrame:
    """Count the null and orphaned values of each foreign key between the source tables.

    All child and parent keys are unioned and aggregated together, which avoids skewed joins.
    """
    tables = vars(load_tables(spark, source, *REPORT_TABLES, "quota_overrides"))
    tables["beneficiaries"] = key_installations(tables["beneficiaries"])
    # Seed each foreign key with a zero-count row so it appears in the result even if both tables are empty.
    seed_rows = ", ".join(
        f"('{child}', '{parent}', string(NULL), 0, false)"
        for child, _, parent, _ in _FOREIGN_KEYS
    )
    key_dfs = [
        spark.sql(
            f"VALUES {seed_rows} AS foreign_keys(child_table, parent_table, value, uses, known)"
        )
    ]
    for child, foreign_key, parent, parent_key in _FOREIGN_KEYS:
        key_dfs.append(
            tables[child].selectExpr(
                f"'{child}'", f"'{parent}'", f"string({foreign_key})", "1", "false"
            )
        )
        key_dfs.append(
            tables[parent].selectExpr(
                f"'{child}'", f"'{parent}'", f"string({parent_key})", "0", "true"
            )
        )
    return (
        reduce(DataFrame.union, key_dfs)
        .groupBy("child_table", "parent_table", "value")
        .agg(
            F.expr("sum(uses) AS uses"),
            F.expr("value IS NOT NULL AND NOT any(known) AS orphan"),
        )
        .groupBy("child_table", "parent_table")
        .agg(
            F.expr("sum(uses) AS child_rows"),
            F.expr("sum(IF(value IS NULL, uses, 0)) AS null_rows"),
            F.expr("sum(IF(orphan, uses, 0)) AS orphan_rows"),
            F.expr("count_if(orphan) AS orphan_values"),
        )
    )


def tariff_coverage(spark: SparkSession, source: Source) -> DataFrame:
    """Check that each utility and semester with readings has one valid tariff, and report the last known price."""
    tables = load_tables(
        spark, source, "beneficiaries", "readings", "plant_links", "plants", "tariffs"
    )
    links = attach_plants(
        key_installations(tables.beneficiaries), tables.plant_links, tables.plants
    )
    utilities = (
        links.where("id_concessionaria IS NOT NULL")
        .select("instalacao", "id_concessionaria")
        .distinct()
    )
    reading_counts = (
        tables.readings.where("mes_ano IS NOT NULL")
        .groupBy(
            F.col(READING_INSTALLATION).alias("instalacao"),
            F.year("mes_ano").alias("ano"),
            semester_no("mes_ano").alias("semester_no"),
        )
        .agg(F.expr("count(*) AS reading_count"))
    )
    required_periods = join_summaries(utilities, reading_counts).select(
        *TARIFF_PERIOD, "reading_count"
    )
    semesters = (
        required_periods.unionByName(
            semester_tariffs(tables.tariffs), allowMissingColumns=True
        )
        .groupBy(*TARIFF_PERIOD)
        .agg(
            F.expr("count_if(reading_count IS NULL) AS tariff_rows"),
            F.expr("sum(reading_count) AS reading_count"),
            F.expr(f"count({TARIFF}) AS prices"),
            F.expr(f"min({TARIFF}) FILTER (WHERE {TARIFF} > 0) AS price"),
        )
    )
    preceding_window = (
        Window.partitionBy("id_concessionaria")
        .orderBy("ano", "semester_no")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    status_sql = """
        CASE WHEN tariff_rows = 0 THEN 'missing'
             WHEN tariff_rows > 1 THEN 'repeated'
             WHEN prices = 0 THEN 'null_price'
             WHEN price IS NULL THEN 'not_positive'
             ELSE 'ok'
        END AS status"""
    return (
        semesters.withColumn(
            "fallback_price", F.last("price", ignorenulls=True).over(preceding_window)
        )
        .where("reading_count IS NOT NULL")
        .selectExpr(
            *TARIFF_PERIOD, "reading_count", "tariff_rows", status_sql, "fallback_price"
        )
    )


def plan_audit_drift(spark: SparkSession, source: Source) -> DataFrame:
    """Find plans whose terms differ from their latest revision, that have no history, or that exist only in history."""
    tables = load_tables(spark, source, "plans", "plan_history")
    joined = tables.plans.withColumn("is_current", F.lit(True)).join(
        get_latest_revisions(tables.plan_history), PLAN_ID, "full"
    )
    terms = {
        "kwh_differs": KWH,
        "fee_differs": FEE,
        "discount_differs": NOMINAL_DISCOUNT,
    }
    status_sql = "CASE WHEN save IS NULL THEN 'no_history' WHEN is_current IS NULL THEN 'no_plan' ELSE 'differs' END"
    return (
        joined.withColumn("status", F.expr(status_sql))
        .selectExpr(
            PLAN_ID,
            "status",
            "save.aud_ins_dttm AS last_saved_at",
            *(
                f"IF(status = 'differs', NOT {term} <=> save.{term}, NULL) AS {flag}"
                for flag, term in terms.items()
            ),
        )
        .where(f"status <> 'differs' OR {' OR '.join(terms)}")
    )
