"""Keyed merge-on-read tables maintained by a streaming query.

Late-arriving rows span every month, so rewriting the affected partitions would rewrite the whole table per batch.
Instead, batches are appended and merged by key on read. Rows are bucketed by their first key column, so a lookup
reads only the buckets for its keys. A bucket is compacted once it has accumulated `compact_after` batches.
"""

from abc import ABC, abstractmethod
from collections import Counter
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sunledger.operators.scope import (
    BUCKET,
    bucket_of,
    prune_by_keys,
    get_buckets_for_keys,
)
from sunledger.operators.sizes import repartition_if_large
from sunledger.sources.published import PublishedTable

DELETED_COLUMN = "_deleted"


class _StreamingTable(ABC):
    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        compact_after: int = 32,
    ):
        self._table = PublishedTable(spark, path, [BUCKET])
        self._keys = list(keys)
        self._compact_after = compact_after

    @property
    def exists(self) -> bool:
        """Whether any batch has been stored."""
        return self._table.exists

    def read(self, keys_df: DataFrame | None = None) -> DataFrame:
        """Return the current rows, optionally filtered to the values of the first key column in `keys_df`."""
        if keys_df is None:
            return self._merge(self._table.read().drop(BUCKET))
        df = self._table.read(
            self._table.version.partitions(BUCKET, get_buckets_for_keys(keys_df))
        ).drop(BUCKET)
        key = self._keys[0]
        return self._merge(
            repartition_if_large(prune_by_keys(df, key, keys_df), key).join(
                keys_df, key, "left_semi"
            )
        )

    def _store(self, df: DataFrame, batch_id: int) -> None:
        if self._table.has_batch(batch_id):
            # A replayed batch must still be evaluated, or Spark would not commit the upstream operators' state.
            df.write.save(format="noop", mode="append")
            return
        version = self._table.version
        batch_counts = Counter(folder.rpartition("=")[2] for folder in version.folders)
        to_compact = version.partitions(
            BUCKET,
            (
                bucket
                for bucket, count in batch_counts.items()
                if count >= self._compact_after
            ),
        )
        if to_compact.folders:
            df = df.unionByName(self._merge(self._table.read(to_compact).drop(BUCKET)))
        df = df.withColumn(BUCKET, bucket_of(self._keys[0])).hint("rebalance", BUCKET)
        self._table.replace_partitions(to_compact, df, batch_id=batch_id)

    def _values(self, df: DataFrame) -> list[str]:
        return [column for column in df.columns if column not in self._keys]

    @abstractmethod
    def _merge(self, df: DataFrame) -> DataFrame:
        """Reduce to one row per key, in a form that can be merged again."""


class UpsertTable(_StreamingTable):
    """A streaming table that keeps the latest row for each key."""

    def upsert(self, df: DataFrame, batch_id: int) -> None:
        """Upsert a batch with one row per key. A row with `_deleted` set to true deletes its key."""
        is_deleted = (
            F.col(DELETED_COLUMN) if DELETED_COLUMN in df.columns else F.lit(False)
        )
        self._store(
            df.withColumns(
                {DELETED_COLUMN: is_deleted, "_batch": F.lit(batch_id).cast("bigint")}
            ),
            batch_id,
        )

    def read(self, keys_df: DataFrame | None = None) -> DataFrame:
        """Return the current rows, optionally filtered to the values of the first key column in `keys_df`."""
        return super().read(keys_df).drop(DELETED_COLUMN, "_batch")

    def _merge(self, df: DataFrame) -> DataFrame:
        latest = F.expr(
            f"max_by(struct({', '.join(self._values(df))}), _batch) AS latest"
        )
        return (
            df.groupBy(*self._keys)
            .agg(latest)
            .select(*self._keys, "latest.*")
            .where(f"NOT {DELETED_COLUMN}")
        )


class RunningTotalsTable(_StreamingTable):
    """A streaming table of per-key sums across all batches. A sum is null until it receives a non-null value."""

    def add(self, df: DataFrame, batch_id: int) -> None:
        """Add a batch's sums to the running totals."""
        self._store(df, batch_id)

    def _merge(self, df: DataFrame) -> DataFrame:
        return df.groupBy(*self._keys).agg(
            *(F.sum(column).alias(column) for column in self._values(df))
        )
