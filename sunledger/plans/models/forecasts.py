"""Forecast monthly energy and impute missing months, with baseline and actual values for comparison."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sunledger.columns import GENERATING_UNIT
from sunledger.operators.monthly import monthly_totals, unit_month_generation
from sunledger.operators.seasonality import expected_energy
from sunledger.operators.sizes import (
    repartition_if_large,
    shuffle_partitions,
    estimate_partition_count,
)
from sunledger.plans import defaults
from sunledger.sources.tables import Source, load_table
from sunledger.sources.workspace import stage

_MIN_KNOWN_MONTHS = 12
# Fallback prediction interval multipliers, used when the history is too short to backtest.
_DEFAULT_ERROR_RANGE = (0.75, 1.25)


def forecast_generation(
    spark: SparkSession, source: Source, *, year: int = defaults.CLOSED_YEAR
) -> DataFrame:
    """Forecast a year of monthly generation for every unit, using only data from before that year."""
    series = _build_series(
        unit_month_generation(load_table(spark, "generation", source)),
        GENERATING_UNIT,
        "generated_kwh",
    )
    forecasts = _forecast(series, GENERATING_UNIT, date(year, 1, 1), months=12)
    return forecasts.select(
        GENERATING_UNIT, "month_start", "forecast_kwh", "baseline_kwh", "actual_kwh"
    )


def forecast_received_energy(
    spark: SparkSession,
    source: Source,
    *,
    first_month: date = date(defaults.CLOSED_YEAR, 7, 1),
    coverage: float = 0.8,
) -> DataFrame:
    """Forecast six months of energy for every installation with a reading in the month before `first_month`.

    Prediction intervals come from backtesting the same model a year earlier. `coverage` is the target
    fraction of actual values that fall within the interval.
    """
    readings = load_table(spark, "readings", source)
    series = stage(_build_series(monthly_totals(readings), "instalacao", "total_kwh"))
    num_partitions = max(
        shuffle_partitions(spark), estimate_partition_count(readings) or 0
    )

    def forecast_from(start: date) -> DataFrame:
        active_series = series.where(
            f"kwh_by_month[add_months(DATE'{start}', -1)] IS NOT NULL"
        )
        # Series are small but expensive to fit, so set the partition count to prevent AQE coalescing.
        return _forecast(
            active_series.repartition(num_partitions, "instalacao"),
            "instalacao",
            start,
            months=6,
        )

    lower_factor, upper_factor = _estimate_error_range(
        forecast_from(date(first_month.year - 1, first_month.month, 1)), coverage
    )
    return forecast_from(first_month.replace(day=1)).select(
        "instalacao",
        "month_start",
        (F.col("forecast_kwh") * min(lower_factor, 1.0)).alias("low_kwh"),
        "forecast_kwh",
        (F.col("forecast_kwh") * max(upper_factor, 1.0)).alias("high_kwh"),
        "baseline_kwh",
        "actual_kwh",
    )


def fill_missing_months(
    spark: SparkSession,
    source: Source,
    *,
    held_out: date | None = date(defaults.CLOSED_YEAR - 1, 7, 1),
) -> DataFrame:
    """Impute energy for the missing months between each installation's first and last observed months.

    The `held_out` month is masked for all installations, so its estimates can be evaluated against actual values.
    """
    series = _build_series(
        monthly_totals(load_table(spark, "readings", source)), "instalacao", "total_kwh"
    )
    training_series = _with_training_months(
        series,
        "true" if held_out is None else f"month <> DATE'{held_out.replace(day=1)}'",
    )
    monthly_energy = _explode_series(
        training_series,
        "sequence(array_min(map_keys(known)), array_max(map_keys(known)), INTERVAL 1 MONTH)",
    )
    return (
        expected_energy(monthly_energy, "instalacao", "known_kwh")
        .withColumn(
            "baseline_kwh", F.median("known_kwh").over(Window.partitionBy("instalacao"))
        )
        .where("known_kwh IS NULL")
        .selectExpr(
            "instalacao",
            "month_start",
            "expected_kwh AS estimated_kwh",
            "baseline_kwh",
            "actual_kwh",
        )
    )


def _estimate_error_range(backtest: DataFrame, coverage: float) -> Sequence[float]:
    """Return the lower and upper actual-to-forecast ratios that bound the central `coverage` of the backtest."""
    # Clipping to [0, 10] and rounding to 0.001 keeps cardinality low enough for exact, deterministic percentiles.
    valid_forecasts = backtest.where("forecast_kwh > 0 AND actual_kwh IS NOT NULL")
    ratio = F.expr(
        "rint(1000 * least(greatest(actual_kwh / forecast_kwh, 0), 10)) / 1000"
    )
    return (
        valid_forecasts.agg(
            F.percentile(ratio, [(1 - coverage) / 2, (1 + coverage) / 2])
        ).first()[0]
        or _DEFAULT_ERROR_RANGE
    )


def _build_series(months: DataFrame, key_col: str, kwh_col: str) -> DataFrame:
    """Aggregate to one row per key, with a chronologically ordered `kwh_by_month` map."""
    entries_sql = f"sort_array(collect_list(struct(month_start, {kwh_col})))"
    return (
        repartition_if_large(months, key_col)
        .groupBy(key_col)
        .agg(F.expr(f"map_from_entries({entries_sql}) AS kwh_by_month"))
    )


def _with_training_months(series: DataFrame, predicate: str) -> DataFrame:
    """Add a `known` map of the training months that match `predicate`, and drop series with too few of them."""
    training_series = series.withColumn(
        "known", F.expr(f"map_filter(kwh_by_month, (month, kwh) -> {predicate})")
    )
    return training_series.where(f"size(known) >= {_MIN_KNOWN_MONTHS}")


def _explode_series(series: DataFrame, months: str) -> DataFrame:
    """Explode each series to one row per given month, with `known_kwh` for training and `actual_kwh` for evaluation."""
    exploded = series.withColumn("month_start", F.expr(f"explode({months})"))
    kwh_cols = {
        "known_kwh": F.expr("known[month_start]"),
        "actual_kwh": F.expr("kwh_by_month[month_start]"),
    }
    return exploded.withColumns(kwh_cols).drop("known", "kwh_by_month")


def _forecast(series: DataFrame, key_col: str, start: date, months: int) -> DataFrame:
    start_sql = f"DATE'{start}'"
    trailing_mean = F.expr(
        "reduce(slice(map_values(known), -12, 12), 0D, (total, kwh) -> total + kwh) / 12"
    )
    history = _with_training_months(series, f"month < {start_sql}").withColumn(
        "baseline_kwh", trailing_mean
    )
    horizon_sql = f"sequence({start_sql}, add_months({start_sql}, {months - 1}), INTERVAL 1 MONTH)"
    fitted = expected_energy(
        _explode_series(history, f"concat(map_keys(known), {horizon_sql})"),
        key_col,
        "known_kwh",
    )
    return fitted.where("known_kwh IS NULL").withColumnRenamed(
        "expected_kwh", "forecast_kwh"
    )
