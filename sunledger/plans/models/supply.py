"""Estimate each plant's supply reliability by bootstrapping its generation history."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sunledger.operators.capacity import CAPACITY_TABLES, plant_demand
from sunledger.operators.monthly import plant_month_generation
from sunledger.operators.sizes import shuffle_partitions
from sunledger.sources.tables import Source, load_tables

_SIMULATION_SCHEMA = (
    "id_tbl_usina bigint, history_months int, contract_kwh double, "
    "p50_kwh double, p90_kwh double, shortfall_chance double"
)


def simulate_plant_supply(
    spark: SparkSession, source: Source, *, years: int = 10_000, seed: int = 42
) -> DataFrame:
    """Estimate each plant's P50 and P90 annual output and contract shortfall probability by Monte Carlo simulation.

    A simulated year samples each calendar month from the same month of a random past year, so plants whose
    history lacks a calendar month are excluded. `p90_kwh` is the output met or exceeded in 90% of years. With the
    default `years`, the standard error of a probability is at most 0.005. The RNG is seeded per plant, so
    the result does not depend on row order.
    """
    tables = load_tables(spark, source, *CAPACITY_TABLES)
    histories = (
        plant_month_generation(tables.plants, tables.generation)
        .selectExpr(
            "id_tbl_usina",
            "month(month_start) AS month",
            "double(generated_kwh) AS kwh",
        )
        .groupBy("id_tbl_usina")
        .agg(F.expr("sort_array(collect_list(struct(month, kwh))) AS history"))
        .where("size(array_distinct(history.month)) = 12")
    )
    plants = histories.join(plant_demand(tables), "id_tbl_usina", "left").selectExpr(
        "id_tbl_usina",
        "size(history) AS history_months",
        # Round off the order-dependent floating-point error from summing fractions of shared quotas.
        "round(12 * coalesce(contracted_kwh, 0), 7) AS contract_kwh",
        "history.month AS months",
        "history.kwh AS outputs",
    )
    # Rows are few but expensive to simulate, so set the partition count to prevent AQE coalescing.
    return plants.repartition(shuffle_partitions(spark), "id_tbl_usina").mapInArrow(
        _make_simulator(years, seed), _SIMULATION_SCHEMA
    )


def _make_simulator(
    years: int, seed: int
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    # Nested functions are pickled by value, so executors do not need this package installed.
    def simulate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            results = np.empty((3, len(batch)))
            for i, plant in enumerate(batch.to_pylist()):
                rng = np.random.default_rng(
                    [seed % 2**64, plant["id_tbl_usina"] % 2**64]
                )
                months, monthly_kwh = np.array(plant["months"]), np.array(
                    plant["outputs"]
                )
                annual_kwh = sum(
                    rng.choice(monthly_kwh[months == month], years)
                    for month in range(1, 13)
                )
                results[:2, i] = np.quantile(
                    annual_kwh, [0.5, 0.1], method="inverted_cdf"
                )
                results[2, i] = np.mean(annual_kwh < plant["contract_kwh"])
            column_names = [
                *batch.column_names[:3],
                "p50_kwh",
                "p90_kwh",
                "shortfall_chance",
            ]
            yield pa.record_batch([*batch.columns[:3], *results], column_names)

    return simulate
