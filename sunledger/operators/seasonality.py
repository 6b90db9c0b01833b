"""A robust seasonal model of monthly energy, fitted to every series at once with window functions.

The logarithm of monthly energy is modelled as the sum of
- the series' median level,
- yearly seasonality with two Fourier harmonics,
- a month-of-year effect on top of that seasonality,
- a linear trend, and
- local drift, estimated from the remaining residuals of neighbouring months.
Residuals are clipped so that outliers such as outages and misread decimals do not distort the fit. The last three
terms shrink towards zero when there are few observations.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sunledger.functions.periods import month_number

_HARMONICS = [
    f"{trig_func}({frequency} * month(month_start) * pi() / 6)"
    for frequency in (1, 2)
    for trig_func in ("sin", "cos")
]
_MAX_SWING = 1.0
_MAX_RESIDUAL = 0.25
_NEIGHBOURING_MONTHS = 8
# Prior weights that shrink each estimate towards zero, in months (squared months for the trend).
_MONTH_PRIOR = 2
_NEIGHBOUR_PRIOR = 6
_TREND_PRIOR = 10_000


def expected_energy(
    monthly_df: DataFrame, series_col: str, observed_col: str
) -> DataFrame:
    """Add `expected_kwh` to every row, fitting the model on `observed_col` only.

    `monthly_df` has one row per series and `month_start`, with a null `observed_col` in the months to estimate.
    Estimates are finite and non-negative, and are 0 for a series with no positive observations.
    """
    series_window = Window.partitionBy(series_col)
    month_window = Window.partitionBy(series_col, "_month")
    rolling_window = series_window.orderBy("_time").rangeBetween(
        -_NEIGHBOURING_MONTHS, _NEIGHBOURING_MONTHS
    )

    seasonality = sum(
        2
        * F.avg(F.expr(f"_residual * {harmonic}")).over(series_window)
        * F.expr(harmonic)
        for harmonic in _HARMONICS
    )
    month_effect = F.sum("_residual").over(month_window) / (
        F.count("_log").over(month_window) + _MONTH_PRIOR
    )
    time_sum_of_squares = F.sum(F.expr("IF(_log IS NULL, 0, _age * _age)")).over(
        series_window
    )
    trend = (
        F.col("_age")
        * F.sum(F.expr("_residual * _age")).over(series_window)
        / (time_sum_of_squares + _TREND_PRIOR)
    )
    drift = F.sum("_residual").over(rolling_window) / (
        F.count("_log").over(rolling_window) + _NEIGHBOUR_PRIOR
    )

    fitted_df = monthly_df.withColumns(
        {
            "_log": F.ln(observed_col),
            "_time": month_number("month_start"),
            "_month": F.month("month_start"),
        }
    )
    mean_time = F.avg(F.expr("IF(_log IS NULL, NULL, _time)")).over(series_window)
    fitted_df = fitted_df.withColumns(
        {
            "_fit": F.median("_log").over(series_window),
            "_age": F.col("_time") - mean_time,
        }
    )
    fitted_df = _add_term(fitted_df, seasonality, _MAX_SWING)
    for term in (month_effect, trend, drift):
        fitted_df = _add_term(fitted_df, term, _MAX_RESIDUAL)
    return fitted_df.selectExpr(
        *monthly_df.columns, "coalesce(exp(_fit), 0) AS expected_kwh"
    )


def _add_term(fitted_df: DataFrame, term: Column, max_residual: float) -> DataFrame:
    """Add a term to the fit, estimating it from the current residuals clipped to +/- `max_residual`."""
    residual = F.expr(f"sign(_log - _fit) * least(abs(_log - _fit), {max_residual})")
    return fitted_df.withColumn("_residual", residual).withColumn(
        "_fit", F.col("_fit") + F.coalesce(term, F.lit(0))
    )
