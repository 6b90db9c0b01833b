"""Cluster installations by seasonal energy profile."""

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sunledger.operators.monthly import monthly_totals
from sunledger.session import run_concurrently
from sunledger.sources.tables import Source, load_table
from sunledger.sources.workspace import stage


def seasonal_segments(
    spark: SparkSession,
    source: Source,
    *,
    segments: int = 5,
    min_months: int = 36,
    seeds: Sequence[int] = (1, 2, 3),
) -> DataFrame:
    """Cluster installations with k-means by the share of their energy in each calendar month.

    `distance` is the Euclidean distance from an installation's profile to its segment's centroid. A single run can
    assign a whole cluster to one outlier, so one model is fitted per seed and the lowest-cost model is kept.
    """
    profiles = stage(
        _build_seasonal_profiles(
            monthly_totals(load_table(spark, "readings", source)), min_months
        )
    )
    # Spark's k-means fails unless initialization finds k distinct points; each init step finds at least one.
    k = profiles.select("profile").distinct().limit(segments).count()
    if k < 2:
        return profiles.selectExpr("*", "0 AS segment", "0D AS distance")

    dataset = profiles.withColumn("features", array_to_vector("profile"))
    estimators = [
        KMeans(
            k=k, seed=seed, initSteps=k, maxIter=50, tol=1e-5, predictionCol="segment"
        )
        for seed in seeds
    ]
    models = run_concurrently(
        spark, lambda estimator: estimator.fit(dataset), estimators
    )
    assignments = min(models, key=lambda model: model.summary.trainingCost).transform(
        dataset
    )
    centroid_sql = (
        f"array({', '.join(f'avg(profile[{month}])' for month in range(12))}) AS centre"
    )
    centroids = assignments.groupBy("segment").agg(F.expr(centroid_sql))
    squared_diffs_sql = (
        "zip_with(profile, centre, (own, mean) -> (own - mean) * (own - mean))"
    )
    # Safe to broadcast: there is only one centroid per segment.
    return assignments.join(F.broadcast(centroids), "segment").selectExpr(
        "instalacao",
        "profile",
        "segment",
        f"sqrt(reduce({squared_diffs_sql}, 0D, (total, term) -> total + term)) AS distance",
    )


def _build_seasonal_profiles(monthly_energy: DataFrame, min_months: int) -> DataFrame:
    return (
        monthly_energy.where("total_kwh > 0")
        # Both aggregations share one shuffle; medians do not benefit from map-side partial aggregation.
        .repartition("instalacao")
        .groupBy("instalacao", F.month("month_start").alias("month"))
        .agg(F.expr("median(total_kwh) AS kwh"), F.expr("count(*) AS years"))
        .groupBy("instalacao")
        .agg(
            F.expr("sort_array(collect_list(struct(month, kwh))).kwh AS medians"),
            F.expr("sum(kwh) AS yearly_kwh"),
            F.expr("sum(years) AS months"),
        )
        .where(f"size(medians) = 12 AND months >= {min_months:d}")
        .selectExpr(
            "instalacao", "transform(medians, kwh -> kwh / yearly_kwh) AS profile"
        )
    )
