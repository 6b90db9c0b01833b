"""Reader for source tables in SQLite, for which Spark does not bundle a JDBC driver."""

import re
import sqlite3
from collections.abc import Iterable, Iterator, Sequence
from contextlib import closing
from dataclasses import dataclass
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from sunledger.sources.schemas import SchemaMismatch

_FETCH_SIZE = 10_000
# SQLite stores decimals as doubles, which preserve this many significant digits.
_EXACT_DIGITS = 15
_TYPES = {
    "smallint": pa.int16(),
    "int": pa.int32(),
    "date": pa.date32(),
    **dict.fromkeys(("integer", "bigint"), pa.int64()),
    **dict.fromkeys(("timestamp", "datetime"), pa.timestamp("us")),
    **dict.fromkeys(
        ("text", "clob", "char", "nchar", "varchar", "nvarchar"), pa.string()
    ),
    **dict.fromkeys(("real", "float", "double", "decimal", "numeric"), pa.float64()),
}


@dataclass(frozen=True)
class SQLiteDatabase:
    """A SQLite file available at the same path on every executor. Dates and timestamps must be ISO strings.

    Reads are partitioned by rowid range, so each task scans only its own part of the file regardless of the
    column values. Views and tables without a rowid are not supported.
    """

    path: str | Path

    def read(
        self, spark: SparkSession, table: str, columns: Iterable[str], slices: int
    ) -> DataFrame:
        """Read the requested columns that exist, using their declared types. A mistyped value fails the read."""
        requested = {column.lower() for column in columns}
        table_info = self._fetch("SELECT name, type FROM pragma_table_xinfo(?)", table)
        if not table_info:
            raise SchemaMismatch(f"table {table} is missing")
        fields = {
            _quote_identifier(name): (name, _to_arrow_type(sql_type))
            for name, sql_type in table_info
            if name.lower() in requested
        }
        return self._select(spark, table, fields, slices)

    def count(self, spark: SparkSession, table: str) -> int:
        """Count a table's rows by pushing down one count per rowid range and summing the results."""
        fields = {"COUNT(*)": ("row_count", pa.int64())}
        counts = self._select(
            spark, table, fields, spark.sparkContext.defaultParallelism
        )
        return sum(count for (count,) in counts.collect())

    @property
    def _uri(self) -> str:
        return f"{Path(self.path).absolute().as_uri()}?mode=ro"

    def _fetch(self, query: str, *parameters) -> list[tuple]:
        with closing(sqlite3.connect(self._uri, uri=True)) as connection:
            return connection.execute(query, parameters).fetchall()

    def _ranges(self, table: str, slices: int) -> list[tuple[int, int]]:
        # Query MIN and MAX separately so that SQLite can find each without a table scan.
        low, high = (
            self._fetch(f"SELECT {agg}(_rowid_) FROM {_quote_identifier(table)}")[0][0]
            or 0
            for agg in ("MIN", "MAX")
        )
        stride = (high - low) // slices + 1
        return [
            (start, min(start + stride - 1, high))
            for start in range(low, high + 1, stride)
        ]

    def _select(
        self,
        spark: SparkSession,
        table: str,
        fields: dict[str, tuple[str, pa.DataType]],
        slices: int,
    ) -> DataFrame:
        # Some SQLite builds return null rowids for a view, which would make it appear empty.
        if self._fetch(
            "SELECT 1 FROM sqlite_master WHERE type = 'view' AND name = ? COLLATE NOCASE",
            table,
        ):
            raise SchemaMismatch(f"{table} is a view, not a table")
        uri = self._uri
        ranges = self._ranges(table, slices)
        schema = pa.schema(list(fields.values()))
        query = f"SELECT {', '.join(fields)} FROM {_quote_identifier(table)} WHERE _rowid_ BETWEEN ? AND ?"

        # Both functions are nested so that executors can run them without having this package installed.
        def to_arrow(values: Sequence, data_type: pa.DataType) -> pa.Array:
            if pa.types.is_decimal(data_type):
                decimals = [
                    None if value is None else Decimal(f"{value:.{_EXACT_DIGITS}g}")
                    for value in values
                ]
                return pa.array(decimals, data_type)
            is_text = pa.types.is_string(data_type) or pa.types.is_temporal(data_type)
            return pa.array(values, pa.string() if is_text else None).cast(data_type)

        def read_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            with closing(sqlite3.connect(uri, uri=True)) as connection:
                for index in (
                    index for batch in batches for index in batch["id"].to_pylist()
                ):
                    cursor = connection.execute(query, ranges[index])
                    while rows := cursor.fetchmany(_FETCH_SIZE):
                        yield pa.record_batch(
                            list(map(to_arrow, zip(*rows, strict=True), schema.types)),
                            schema=schema,
                        )

        range_ids = spark.range(len(ranges), numPartitions=len(ranges))
        # The source timestamps are timezone-naive and must stay that way.
        return range_ids.mapInArrow(
            read_ranges, from_arrow_schema(schema, prefer_timestamp_ntz=True)
        )


def _quote_identifier(name: str) -> str:
    return '"' + name.replace('"', '""') + '"'


def _to_arrow_type(sql_type: str) -> pa.DataType:
    name = re.match(r"\w*", sql_type.lower())[0]
    type_args = [int(number) for number in re.findall(r"\d+", sql_type)]
    if name in ("decimal", "numeric") and type_args and type_args[0] <= _EXACT_DIGITS:
        return pa.decimal128(*type_args)
    return _TYPES.get(name, pa.binary())
