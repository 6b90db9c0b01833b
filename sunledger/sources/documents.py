"""Hash-bucketed storage for JSON reports.

Each report is stored as one line of UTF-8 JSON, with header fields that identify it:

    {"id_tbl_usina":7,"part":1,"report":{"detalhamento_beneficiarios":[...],"geral_usina":[...]}}

One file per report would create millions of small files, so reports are hash-partitioned by id into a fixed number
of buckets, regardless of id cardinality or sparsity. Each draft's files are sorted by id.
"""

import zlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sunledger.sources.published import PublishedTable, TableVersion
from sunledger.sources.schemas import to_ddl

NUM_BUCKETS = 32
PLANT_HEADER = {"id_tbl_usina": "bigint", "part": "int"}
REQUEST_HEADER = {"request_id": "bigint", "requested_at": "timestamp_ntz"}

_HEADER_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}
_REPORT_KEY = ',"report":'


def serialize_documents(documents: DataFrame, header: dict[str, str]) -> DataFrame:
    """Add a `value` column with the header columns and `report_json` serialized as one JSON line."""
    header_prefix = F.substring_index(
        F.to_json(F.struct(*header), _HEADER_OPTIONS), "}", 1
    )
    return documents.withColumn(
        "value", F.concat(header_prefix, F.lit(_REPORT_KEY), "report_json", F.lit("}"))
    )


def deserialize_documents(lines: DataFrame, header: dict[str, str]) -> DataFrame:
    """Extract the header columns and `report_json` from stored JSON lines.

    The report is extracted as a substring rather than parsed, so it round-trips byte for byte even if malformed.
    """
    header_prefix = F.substring_index("value", _REPORT_KEY, 1)
    report_start = F.instr("value", _REPORT_KEY) + len(_REPORT_KEY)
    report = F.when(
        report_start > len(_REPORT_KEY),
        F.substring("value", report_start, F.length("value") - report_start),
    )
    return lines.select(
        F.from_json(
            F.concat(header_prefix, F.lit("}")), to_ddl(header), _HEADER_OPTIONS
        ).alias("header"),
        F.coalesce(report, "value").alias("report_json"),
    ).select("header.*", "report_json")


def with_bucket(df: DataFrame, id_column: str) -> DataFrame:
    """Add the `bucket` partition column by hashing the report id in `id_column`."""
    return df.withColumn(
        "bucket", F.crc32(F.col(id_column).cast("string")) % NUM_BUCKETS
    )


class DocumentTable(PublishedTable):
    """A published table of reports that uses the first header column as its lookup key."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        header: dict[str, str],
        compression: str | None = None,
    ):
        super().__init__(spark, path, ["bucket"], "text", compression)
        self._header = header
        self._id = next(iter(header))

    def draft(self, df: DataFrame) -> TableVersion:
        """Write reports as an unpublished draft that is not yet visible to readers."""
        return self.draft_gathered(
            with_bucket(df, self._id).hint("rebalance", "bucket")
        )

    def draft_gathered(self, df: DataFrame) -> TableVersion:
        """Write a draft without a shuffle, for reports already partitioned by their `bucket` column."""
        lines = serialize_documents(df, self._header).select(
            "bucket", self._id, "value"
        )
        return super().draft(
            lines.sortWithinPartitions("bucket", self._id).select("value", "bucket")
        )

    def documents(self, version: TableVersion | None = None) -> DataFrame:
        """Read the reports in `version`, such as a draft, defaulting to the published version."""
        return deserialize_documents(self.read(version), self._header)

    def find(self, report_id: int) -> DataFrame:
        """Return the documents for `report_id`, scanning only its bucket."""
        bucket_partition = self.version.partitions(
            "bucket", [zlib.crc32(str(report_id).encode()) % NUM_BUCKETS]
        )
        return self.documents(bucket_partition).where(F.col(self._id) == report_id)
