"""Energy credited to each installation over time."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sunledger.functions.periods import month_number
from sunledger.operators import monthly
from sunledger.sources.tables import Source, load_table


def installation_month_energy(spark: SparkSession, source: Source) -> DataFrame:
    """Return the off-peak, peak and total kWh credited per installation and month."""
    return monthly.installation_month_energy(load_table(spark, "readings", source))


def energy_trends(spark: SparkSession, source: Source) -> DataFrame:
    """Return monthly energy per installation with prior-month, prior-year and trailing 12-month comparisons."""
    monthly_energy = monthly.monthly_totals(load_table(spark, "readings", source))
    installation_window = Window.partitionBy("instalacao").orderBy("month_number")
    trailing_window = installation_window.rangeBetween(-11, 0)
    window_exprs = {
        "previous_month_kwh": F.max("total_kwh").over(
            installation_window.rangeBetween(-1, -1)
        ),
        "previous_year_kwh": F.max("total_kwh").over(
            installation_window.rangeBetween(-12, -12)
        ),
        "trailing_kwh": F.sum("total_kwh").over(trailing_window),
        "trailing_months": F.count("*").over(trailing_window).cast("int"),
    }
    return (
        monthly_energy.withColumn("month_number", month_number("month_start"))
        .withColumns(window_exprs)
        .selectExpr(
            *monthly_energy.columns,
            "previous_month_kwh",
            "previous_year_kwh",
            "IF(previous_year_kwh > 0, total_kwh / previous_year_kwh, NULL) AS year_ratio",
            "trailing_kwh",
            "trailing_months",
        )
    )
