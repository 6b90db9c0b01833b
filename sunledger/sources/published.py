"""Versioned output tables with atomic commits.

Spark's overwrite mode deletes the old files before the new ones are complete, so an interrupted write loses the
table. Instead, Spark writes a draft, which is committed by a numbered manifest that lists the current folders:

    <table>/write=<id>/ano=2023/part-....parquet
    <table>/_versions/00000002.json
    <table>/_drafts/write=<id>/...
    <table>/_retired/00000002/write=<id>/...

Once the manifest is written, replaced folders move to `_retired` and the draft moves to the table root. Interrupted
moves are completed the next time the table is opened. Readers skip names that start with an underscore, so reading
the folder directly never yields duplicates. Data is never deleted: `unused_folders` lists candidates for cleanup.
A table supports only one writer at a time.
"""

import json
import uuid
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sunledger.columns import QUARANTINE_REASON
from sunledger.sources.folders import Folder

# Number of streaming writes at one compaction level that are merged into a single write at the next level.
_MERGED_AT_ONCE = 16


@dataclass(frozen=True)
class TableVersion:
    """A table snapshot: its data folders and the writer metadata (`note`) committed with them."""

    schema: dict | None = None
    file_format: str = "parquet"
    folders: list[str] = field(default_factory=list)
    note: dict = field(default_factory=dict)
    number: int = 0
    moves: dict[str, str] = field(default_factory=dict)

    @property
    def writes(self) -> list[str]:
        """The top-level `write=<id>` folders, oldest first."""
        return list(dict.fromkeys(name.partition("/")[0] for name in self.folders))

    def partitions(self, column: str, values: Iterable) -> Self:
        """Return a copy of this version pruned to the partitions where `column` is in `values`."""
        partition_dirs = {f"{column}={value}" for value in values}
        return replace(
            self,
            folders=[
                name
                for name in self.folders
                if partition_dirs.intersection(name.split("/"))
            ],
        )


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as empty."""
    return (
        spark.range(0)
        .select(
            *(F.lit(None).cast(column.dataType).alias(column.name) for column in schema)
        )
        .limit(0)
    )


class PublishedTable:
    """A table of Parquet or text files with atomic overwrite and append, opened at its latest version."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: Sequence[str] = (),
        file_format: str = "parquet",
        compression: str | None = None,
    ):
        self._spark = spark
        self.path = str(path)
        self._folder = Folder(spark, self.path)
        self._partition_by = list(partition_by)
        self._format = file_format
        self._options = {"compression": compression} if compression else {}
        manifest_files = [
            name for name in self._folder.names("_versions") if name.endswith(".json")
        ]
        manifest = (
            json.loads(self._folder.read_text(f"_versions/{manifest_files[-1]}"))
            if manifest_files
            else {}
        )
        self._adopt(TableVersion(**manifest))

    @property
    def exists(self) -> bool:
        """Whether any version has been published."""
        return self.version.number > 0

    def read(self, version: TableVersion | None = None) -> DataFrame:
        """Read the current version, or the given draft or subset of partitions."""
        version = version or self.version
        if version.schema is None:
            raise FileNotFoundError(f"no table has been published at {self.path}")
        schema = StructType.fromJson(version.schema)
        if not version.folders:
            return create_empty_df(self._spark, schema)
        base_path = self.path if version.number else f"{self.path}/_drafts"
        paths = [f"{base_path}/{folder}" for folder in version.folders]
        return self._spark.read.load(
            paths, version.file_format, schema, basePath=base_path
        ).selectExpr(*schema.names)

    def draft(self, df: DataFrame) -> TableVersion:
        """Write an uncommitted draft that can be validated before it becomes visible to readers."""
        return self._write(df)

    def _write(self, df: DataFrame) -> TableVersion:
        folders = [f"write=w{uuid.uuid4().hex}"]
        path = f"{self.path}/_drafts/{folders[0]}"
        df.write.save(
            path, self._format, partitionBy=self._partition_by or None, **self._options
        )
        for column in self._partition_by:
            folders = [
                f"{parent}/{name}"
                for parent in folders
                for name in self._folder.names(f"_drafts/{parent}")
                if name.startswith(f"{column}=")
            ]
        if not folders:
            Folder(self._spark, path).remove()
        return TableVersion(df.schema.jsonValue(), self._format, folders)

    def publish(self, draft: TableVersion, keep: Iterable[str] = (), **note) -> None:
        """Commit a draft and the existing folders in `keep` as a new version, merging `note` into its metadata."""
        current = self.version
        version = replace(
            draft,
            folders=[*keep, *draft.folders],
            note=current.note | note,
            number=current.number + 1,
        )
        version_id = f"{version.number:08d}"
        folders = set(version.folders)
        writes = set(version.writes)
        dropped = (folder for folder in current.folders if folder not in folders)
        retired = (
            folder if (write_dir := folder.partition("/")[0]) in writes else write_dir
            for folder in dropped
        )
        moves = {folder: f"_retired/{version_id}/{folder}" for folder in retired}
        version = replace(
            version,
            moves=moves
            | {f"_drafts/{write_dir}": write_dir for write_dir in draft.writes},
        )
        self._folder.create(
            f"_versions/{version_id}.json", json.dumps(asdict(version)).encode()
        )
        self._adopt(version)

    def _adopt(self, version: TableVersion) -> None:
        for source, destination in version.moves.items():
            self._folder.move(source, destination)
        self.version = version

    def replace(self, df: DataFrame, **note) -> None:
        """Atomically overwrite the whole table."""
        self.publish(self.draft(df), **note)

    def replace_split(
        self, schema: StructType, partition_dfs: Mapping[int, DataFrame], **note
    ) -> None:
        """Overwrite the table from one DataFrame per value of its only partition column, avoiding a sort on it."""
        (column,), write_dir = self._partition_by, f"write=w{uuid.uuid4().hex}"
        dfs_by_folder = {
            f"{write_dir}/{column}={value:d}": df for value, df in partition_dfs.items()
        }
        for folder, df in dfs_by_folder.items():
            df.drop(column).write.save(
                f"{self.path}/_drafts/{folder}", self._format, **self._options
            )
        self.publish(
            TableVersion(schema.jsonValue(), self._format, list(dfs_by_folder)), **note
        )

    def replace_partitions(
        self, old_partitions: TableVersion, df: DataFrame, *other_dfs: DataFrame, **note
    ) -> None:
        """Overwrite the given partitions, even if that leaves them empty. All other files are unchanged.

        Multiple DataFrames must have the same columns. They are written sequentially and committed together.
        """
        drafts = [self.draft(input_df) for input_df in (df, *other_dfs)]
        folders = [folder for draft in drafts for folder in draft.folders]
        self.publish(
            replace(drafts[0], folders=folders), self._besides(old_partitions), **note
        )

    def _besides(self, subset: TableVersion) -> list[str]:
        excluded = set(subset.folders)
        return [folder for folder in self.version.folders if folder not in excluded]

    def unused_folders(self) -> list[str]:
        """List the paths of retired data and uncommitted drafts, including drafts still in progress."""
        return [
            f"{self.path}/{root}/{name}"
            for root in ("_retired", "_drafts")
            for name in self._folder.names(root)
        ]

    def has_batch(self, batch_id: int) -> bool:
        """Return whether a micro-batch has already been committed."""
        return (
            "batch_id" in self.version.note
            and batch_id <= self.version.note["batch_id"]
        )

    def append_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Append a micro-batch idempotently.

        Writes are merged by tiered compaction, in which a full level becomes one write at the next level. Both
        the folder count and the write amplification therefore grow logarithmically with the number of batches.
        """
        if self.has_batch(batch_id):
            return
        draft = self.draft(batch_df)
        levels = self.version.note.get("levels", []) + [0] * len(draft.writes)
        self.publish(draft, self.version.folders, batch_id=batch_id, levels=levels)
        while len(levels) >= _MERGED_AT_ONCE and levels[-_MERGED_AT_ONCE] == levels[-1]:
            count = levels.count(levels[-1])
            latest = self.version.partitions(
                "write",
                (name.partition("=")[2] for name in self.version.writes[-count:]),
            )
            levels = [*levels[:-count], levels[-1] + 1]
            compacted = self._write(
                self.read(latest).hint("rebalance", *self._partition_by)
            )
            self.publish(compacted, self._besides(latest), levels=levels)


class TableWithQuarantine(PublishedTable):
    """A table partitioned by period that quarantines rows with a non-null `quarantine_reason`.

    Accepted and quarantined rows are written to separate partitions in a single pass and committed together.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        period_column: str = "ano",
        compression: str | None = None,
    ):
        super().__init__(
            spark, path, ("quarantined", period_column), compression=compression
        )

    def draft(self, df: DataFrame) -> TableVersion:
        """Write accepted and quarantined rows as an uncommitted draft."""
        return super().draft(
            df.withColumn("quarantined", F.isnotnull(QUARANTINE_REASON))
        )

    @staticmethod
    def accepted_part(version: TableVersion) -> TableVersion:
        """Return the non-quarantined partitions of a version or draft."""
        return version.partitions("quarantined", ["false"])

    def accepted(self) -> DataFrame:
        """Return the rows that passed validation."""
        return self.read(self.accepted_part(self.version)).drop(
            "quarantined", QUARANTINE_REASON
        )

    def quarantine(self) -> DataFrame:
        """Return the quarantined rows with their quarantine reasons."""
        return self.read(self.version.partitions("quarantined", ["true"])).drop(
            "quarantined"
        )


def store(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the table at `path` with `df` and read it back."""
    table = PublishedTable(df.sparkSession, path)
    table.replace(df)
    return table.read()
