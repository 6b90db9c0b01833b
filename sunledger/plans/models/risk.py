"""Predict each subscriber's probability of a contract shortfall or churn.

Features use only trailing windows, and each job fits a single logistic regression across all subscribers.
"""

from collections.abc import Mapping
from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sunledger.columns import NOMINAL_DISCOUNT
from sunledger.functions.periods import month_number
from sunledger.operators.monthly import (
    VARIANCE_TABLES,
    build_contracts,
    monthly_totals,
    subscriber_months,
)
from sunledger.operators.sizes import repartition_if_large
from sunledger.plans import defaults
from sunledger.sources.tables import Source, load_tables
from sunledger.sources.workspace import stage


def _clip(limit: float, expr: str) -> str:
    """Return SQL that clips `expr` to [-limit, limit] to reduce the impact of bad readings. Nulls become 0."""
    return f"greatest(-{limit}, least({limit}, coalesce({expr}, 0)))"


# `energy` and `contract` are log-transformed, so their differences are log ratios.
_SHORTFALL_FEATURES = {
    "season_to_contract": _clip(0.5, "season - contract"),
    "moved_season_to_contract": _clip(0.5, "season + recent_surprise - contract"),
    "year_to_contract": _clip(0.5, "last_year - contract"),
    "month_to_contract": _clip(0.5, "last_month - contract"),
    "newcomer_year_to_contract": _clip(
        0.5, "IF(season IS NULL, last_year - contract, 0)"
    ),
    "newcomer_month_to_contract": _clip(
        0.5, "IF(season IS NULL, last_month - contract, 0)"
    ),
    "neighbours_to_contract": _clip(0.5, "season_neighbours - contract"),
    "recent_surprise": _clip(0.3, "recent_surprise"),
    "season_short_share": "coalesce(season_short_share - 0.5, 0)",
    "time_of_year_sine": "sin(month_of_year * pi() / 6)",
    "time_of_year_cosine": "cos(month_of_year * pi() / 6)",
}

_CHURN_FEATURES = {
    "delivery": "delivery",
    "recent_delivery": "recent_delivery",
    "surprise": "coalesce(surprise, 0)",
    "recent_surprise": "coalesce(recent_surprise, 0)",
    "recent_decline": "least(recent_surprise + 0.1, 0)",
    "short_share": "short_share",
    "discount": _clip(50, NOMINAL_DISCOUNT),
    "discount_unknown": f"{NOMINAL_DISCOUNT} IS NULL",
    "price": _clip(1, "try_divide(double(fee), contracted_kwh) - 1"),
    "tenure": "ln(tenure)",
}


def shortfall_risk(
    spark: SparkSession, source: Source, *, year: int = defaults.CLOSED_YEAR
) -> DataFrame:
    """Predict the probability that a subscriber receives less energy than contracted in each month of `year`.

    The model is trained on prior years. Features use the month's own contract terms, but only earlier readings.
    """
    subscriber_window = Window.partitionBy("id_beneficiario").orderBy("month_number")
    lag_features = {
        "follows_a_month": F.count("*").over(subscriber_window.rangeBetween(-1, -1))
        > 0,
        "last_month": F.max("energy").over(subscriber_window.rangeBetween(-1, -1)),
        "last_year": F.avg("energy").over(subscriber_window.rangeBetween(-12, -1)),
        "season_neighbours": F.avg("energy").over(
            subscriber_window.rangeBetween(-13, -11)
        ),
        "recent_surprise": F.avg("surprise").over(
            subscriber_window.rangeBetween(-4, -1)
        ),
    }
    dataset = stage(
        _build_subscriber_history(spark, source)
        .withColumns(lag_features)
        .where(
            f"follows_a_month AND contracted_kwh > 0 AND year(month_start) <= {year:d}"
        )
        .select(
            "id_beneficiario",
            "month_start",
            _assemble_features(_SHORTFALL_FEATURES),
            F.expr("is_short AS was_short"),
        )
    )
    is_training = F.col("month_start") < date(year, 1, 1)
    risk = _fit_risk_model(dataset.where(is_training), "was_short")
    return dataset.where(~is_training).select(
        "id_beneficiario", "month_start", risk, "was_short"
    )


def churn_risk(
    spark: SparkSession,
    source: Source,
    *,
    month: date = date(defaults.CLOSED_YEAR, 6, 1),
) -> DataFrame:
    """Predict the probability that a subscriber active in `month` has no readings four to six months later.

    The model is trained on every active month whose label was already known as of `month`.
    """
    as_of_sql = f"DATE'{month.replace(day=1)}'"
    subscriber_window = Window.partitionBy("id_beneficiario").orderBy("month_number")
    window_cols = {
        "recent_delivery": F.avg("delivery").over(
            subscriber_window.rangeBetween(-2, 0)
        ),
        "recent_surprise": F.avg("surprise").over(
            subscriber_window.rangeBetween(-2, 0)
        ),
        "short_share": F.avg(F.expr("int(is_short)")).over(
            subscriber_window.rangeBetween(-5, 0)
        ),
        "tenure": F.row_number().over(subscriber_window),
        "has_left": F.count("*").over(subscriber_window.rangeBetween(4, 6)) == 0,
    }
    dataset = stage(
        _build_subscriber_history(spark, source)
        .withColumn("delivery", F.expr(_clip(0.7, "energy - contract")))
        .withColumns(window_cols)
        .where(f"received_kwh > 0 AND month_start <= {as_of_sql}")
        .select(
            "id_beneficiario",
            "month_start",
            _assemble_features(_CHURN_FEATURES),
            "has_left",
        )
    )
    risk = _fit_risk_model(
        dataset.where(f"month_start <= add_months({as_of_sql}, -6)"), "has_left"
    )
    return dataset.where(f"month_start = {as_of_sql}").select(
        "id_beneficiario", risk, "has_left"
    )


def _build_subscriber_history(spark: SparkSession, source: Source) -> DataFrame:
    """Return subscriber-months with a seasonal baseline from prior years (`season`) and its residual (`surprise`)."""
    tables = load_tables(spark, source, *VARIANCE_TABLES)
    same_month_window = Window.partitionBy("id_beneficiario", "month_of_year").orderBy(
        "month_number"
    )
    prior_years_window = same_month_window.rowsBetween(Window.unboundedPreceding, -1)
    seasonal_cols = {
        "seasons": F.sort_array(F.collect_list("energy").over(prior_years_window)),
        "season_short_share": F.avg(F.expr("int(is_short)")).over(prior_years_window),
    }
    median_sql = "(get(seasons, int((size(seasons) - 1) / 2)) + get(seasons, int(size(seasons) / 2))) / 2"
    history = subscriber_months(
        build_contracts(tables), monthly_totals(tables.readings), NOMINAL_DISCOUNT
    )
    return (
        # Always partition by subscriber, so the month-of-year and chronological windows share one shuffle.
        repartition_if_large(history.repartition("id_beneficiario"), "id_beneficiario")
        .withColumn("month_number", month_number("month_start"))
        .selectExpr(
            "*",
            "month(month_start) AS month_of_year",
            "ln(received_kwh) AS energy",
            "ln(contracted_kwh) AS contract",
            "coalesce(variance_kwh < 0, false) AS is_short",
        )
        .withColumns(seasonal_cols)
        .withColumn("season", F.expr(median_sql))
        .withColumn(
            "surprise",
            F.expr("sign(energy - season) * least(abs(energy - season), 0.5)"),
        )
    )


def _assemble_features(feature_exprs: Mapping[str, str]) -> Column:
    return F.expr(
        f"array({', '.join(f'double({expr})' for expr in feature_exprs.values())}) AS features"
    )


def _fit_risk_model(training_data: DataFrame, label_col: str) -> Column:
    """Fit a logistic regression and return its predicted probability as a column expression over `features`."""
    row_count, positive_count = training_data.selectExpr(
        "count(*)", f"count_if({label_col})"
    ).first()
    if positive_count in (0, row_count):
        # With only one class there is nothing to fit, so fall back to the Laplace-smoothed base rate.
        return F.lit((positive_count + 1) / (row_count + 2)).alias("risk")
    labelled = training_data.select(
        array_to_vector("features").alias("features"),
        F.expr(f"double({label_col}) AS label"),
    )
    model = LogisticRegression(regParam=1e-3, maxIter=30, tol=1e-4).fit(labelled)
    dot_product_sql = " + ".join(
        f"{weight!r}D * features[{i}]"
        for i, weight in enumerate(model.coefficients.toArray().tolist())
    )
    return F.expr(f"1 / (1 + exp(-({model.intercept!r}D + {dot_product_sql}))) AS risk")
