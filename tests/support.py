"""Building small tables, and comparing results with DuckDB."""

import math
import os
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import date, datetime
from decimal import Decimal
from itertools import count
from pathlib import Path
from unittest.mock import patch

import duckdb
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, DataFrameWriter

from sunledger.crosscheck import crosscheck_sql
from sunledger.sources.published import PublishedTable
from sunledger.sources.schemas import SCHEMAS

# The Arrow type of each declared type, and how a test spells its values.
_TYPES = {
    "string": (pa.string(), str),
    "int": (pa.int32(), int),
    "bigint": (pa.int64(), int),
    "date": (pa.date32(), date.fromisoformat),
    "timestamp_ntz": (pa.timestamp("us"), datetime.fromisoformat),
    "decimal(15,2)": (pa.decimal128(15, 2), Decimal),
    "decimal(5,2)": (pa.decimal128(5, 2), Decimal),
    "decimal(9,4)": (pa.decimal128(9, 4), Decimal),
    "array<string>": (pa.list_(pa.string()), list),
}


def shared_tables_path(scale: str) -> str:
    """The folder of the shared test tables at one scale."""
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return f"{os.environ['TEST_DATA_DIR']}/{scale}"


def write_rows(path: Path, name: str, rows: Iterable[tuple]) -> None:
    """Write rows of a source table as one Parquet file. Dates, times and decimals are given as text."""
    rows, columns = list(rows), {}
    for position, (column, declared) in enumerate(SCHEMAS[name].items()):
        arrow_type, parse = _TYPES[declared]
        values = [
            None if row[position] is None else parse(row[position]) for row in rows
        ]
        columns[column.lower()] = pa.array(values, arrow_type)
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.table(columns), path)


def write_source(
    folder: Path, tables: Mapping[str, list[tuple]], files: int = 1
) -> str:
    """Write all source tables, each as `files` files. Those not given are empty."""
    for name in SCHEMAS:
        for number in range(files):
            write_rows(
                folder / f"{name}.parquet" / f"{number}.parquet",
                name,
                tables.get(name, [])[number::files],
            )
    return str(folder)


def run_sql(source: str, sql: str) -> pa.Table:
    """Run DuckDB over the tables in a folder."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(source, f"{name}.parquet")
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)
        return connection.sql(sql).to_arrow_table()


def run_crosscheck(source: str, name: str) -> pd.DataFrame:
    """The result of a cross-check statement, as a starting point for checking an inexact job."""
    return run_sql(source, crosscheck_sql(name)).to_pandas()


def collect_sorted_rows(frame: DataFrame, *columns: str) -> list[tuple]:
    """Collected rows in a fixed order, with dates, times and decimals as text."""
    return _normalize_rows((frame.select(*columns) if columns else frame).collect())


def assert_rows_equal(collected: list[tuple], wanted: list[tuple]) -> None:
    """The same bag of rows, with dates, times and decimals given as text. Doubles may differ in their last digits."""
    for got, want in zip(
        _normalize_rows(collected), _normalize_rows(wanted), strict=True
    ):
        assert len(got) == len(want) and all(
            map(_values_equal, got, want)
        ), f"{got} != {want}"


def _normalize_rows(rows: list[tuple]) -> list[tuple]:
    spelled = (
        tuple(
            str(value) if isinstance(value, date | Decimal) else value for value in row
        )
        for row in rows
    )
    return sorted(
        spelled, key=lambda row: [(value is not None, value) for value in row]
    )


def assert_tables_equal(actual: pa.Table, wanted: pa.Table) -> None:
    """Same columns, types and bag of rows. Doubles may differ in their last digits."""
    assert _type_name(pa.struct(actual.schema)) == _type_name(pa.struct(wanted.schema))
    assert actual.num_rows == wanted.num_rows
    for got, want in zip(_sorted_rows(actual), _sorted_rows(wanted), strict=True):
        assert got == want or all(map(_values_equal, got, want)), f"{got} != {want}"


def assert_matches_sql(frame: DataFrame, source: str, name: str) -> None:
    """Compare a result with the cross-check statement called `name`."""
    assert_tables_equal(frame.toArrow(), run_sql(source, crosscheck_sql(name)))


def get_physical_plan(frame: DataFrame) -> str:
    """The physical plan of a DataFrame."""
    return frame._jdf.queryExecution().executedPlan().toString()


@contextmanager
def written_plans() -> Iterator[list[str]]:
    """Gather the plan of every DataFrame that any thread stages or stores meanwhile."""
    plans, open_writer = [], DataFrameWriter.__init__

    def record(writer, frame):
        plans.append(get_physical_plan(frame))
        open_writer(writer, frame)

    with patch.object(DataFrameWriter, "__init__", record):
        yield plans


class Stopped(Exception):
    """Stands for a job that is killed."""


@contextmanager
def stop_before_publishing(table_name: str, after: int = 0) -> Iterator[None]:
    """Stop a job that has written rows for a table but not yet published them, `after` that many successes."""
    publish = PublishedTable.publish
    successes = count()

    def publish_or_stop(table, *args, **note):
        if table.path.endswith(f"/{table_name}") and next(successes) >= after:
            raise Stopped
        publish(table, *args, **note)

    with patch.object(PublishedTable, "publish", publish_or_stop):
        yield


def _type_name(arrow_type: pa.DataType) -> str:
    if pa.types.is_list(arrow_type):
        return f"list<{_type_name(arrow_type.value_type)}>"
    if pa.types.is_struct(arrow_type):
        return (
            f"struct<{[(field.name, _type_name(field.type)) for field in arrow_type]}>"
        )
    return str(arrow_type)


def _sorted_rows(table: pa.Table) -> list[tuple]:
    rows = zip(*(column.to_pylist() for column in table.columns), strict=True)
    return sorted(
        rows,
        key=lambda row: repr([value for value in row if not isinstance(value, float)]),
    )


def _values_equal(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right
