"""Data retention enforcement for former subscribers."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sunledger.columns import READING_INSTALLATION
from sunledger.operators.cleaning import key_installations
from sunledger.operators.skew import salted_join
from sunledger.plans import defaults
from sunledger.session import run_concurrently
from sunledger.sources.published import PublishedTable
from sunledger.sources.tables import Source, Tables, load_tables
from sunledger.sources.workspace import resolve_job_folder, stage, temporary_stages

# Tables that a subscriber's deletion cascades to, mapped to (foreign key, referenced subscriber column).
_DEPENDENT_TABLES = {
    "readings": (READING_INSTALLATION, "instalacao"),
    "reading_changes": (READING_INSTALLATION, "instalacao"),
    "plant_links": ("tbl_beneficiario_id_beneficiario", "id_beneficiario"),
    "quota_overrides": ("id_beneficiario", "id_beneficiario"),
}
_AFFECTED_TABLES = (*_DEPENDENT_TABLES, "report_requests")
_COUNT_COLUMNS = (
    "links_erased",
    "overrides_erased",
    "readings_erased",
    "changes_erased",
    "requests_edited",
)


class ErasureIncomplete(RuntimeError):
    """Raised when rows were erased from the current tables but remain in files from an earlier run."""

    def __init__(self, folders: list[str]):
        super().__init__(
            f"remove these folders to finish the erasure: {', '.join(folders)}"
        )
        self.folders = folders


def erase_departed_subscribers(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    cutoff: date = defaults.RETENTION_CUTOFF,
) -> DataFrame:
    """Maintain copies of six tables in `<output>` that exclude subscribers last credited before `cutoff`.

    Deletes cascade to links, overrides, readings and corrections, and the subscriber's installation is removed from
    all requests. Returns `<output>/receipts`, with these counts for every subscriber erased so far, identified only
    by id. Receipts are written first and the subscriber table last, so a restart resumes with the same subscribers.

    The first run filters the source before writing the copies, so no output file contains an erased row. Later runs
    read the copies. Erasing more rows supersedes files from earlier runs, which this library never deletes. The job
    then raises `ErasureIncomplete` until those files have been removed.
    """
    folder = resolve_job_folder(spark, output, "erase_departed_subscribers")
    targets = {
        name: PublishedTable(spark, f"{folder}/{name}")
        for name in (*_AFFECTED_TABLES, "beneficiaries")
    }
    initialized = targets["beneficiaries"].exists
    tables = load_tables(
        spark,
        (
            {name: target.read() for name, target in targets.items()}
            if initialized
            else source
        ),
        *targets,
    )
    receipts = PublishedTable(spark, f"{folder}/receipts")
    with temporary_stages():
        pending = _build_erasure_receipts(tables, cutoff)
        pending = stage(
            pending.join(receipts.read(), "id_beneficiario", "left_anti")
            if receipts.exists
            else pending
        )
        if not receipts.exists or not pending.isEmpty():
            # Any existing output file may contain subscribers that are now pending erasure.
            has_files = any(
                target.exists or target.unused_folders() for target in targets.values()
            )
            receipts.publish(
                receipts.draft(pending),
                receipts.version.folders,
                supersedes_files=has_files,
            )

        erased = key_installations(tables.beneficiaries).join(
            receipts.read(), "id_beneficiario", "left_semi"
        )
        erased = stage(erased.select("id_beneficiario", "instalacao"))
        if not initialized or not erased.isEmpty():
            retained = _remove_erased_records(tables, erased)
            run_concurrently(
                spark,
                lambda name: targets[name].replace(retained[name]),
                _AFFECTED_TABLES,
            )
            targets["beneficiaries"].replace(
                tables.beneficiaries.join(erased, "id_beneficiario", "left_anti")
            )

    stale_folders = [
        path for target in targets.values() for path in target.unused_folders()
    ]
    if stale_folders and receipts.version.note["supersedes_files"]:
        raise ErasureIncomplete(stale_folders)
    return receipts.read()


def _explode_request_installations(requests: DataFrame) -> DataFrame:
    return requests.selectExpr(
        "request_id", "explode(array_distinct(installations)) AS instalacao"
    )


def _build_erasure_receipts(tables: Tables, cutoff: date) -> DataFrame:
    references = _explode_request_installations(tables.report_requests).selectExpr(
        "instalacao", "date(NULL) AS mes_ano", "'request' AS kind"
    )
    for kind, df in {
        "reading": tables.readings,
        "change": tables.reading_changes,
    }.items():
        references = references.union(
            df.select(READING_INSTALLATION, "mes_ano", F.lit(kind))
        )
    installations = references.groupBy("instalacao").agg(
        F.expr("trunc(max(mes_ano), 'month') AS last_month"),
        F.expr("count_if(kind = 'reading') AS readings_erased"),
        F.expr("count_if(kind = 'change') AS changes_erased"),
        F.expr("count_if(kind = 'request') AS requests_edited"),
    )
    expired = installations.where(F.col("last_month") < cutoff)
    receipts = salted_join(
        key_installations(tables.beneficiaries), expired, "instalacao"
    )
    for name, count_column in {
        "plant_links": "links_erased",
        "quota_overrides": "overrides_erased",
    }.items():
        subscriber_id = F.col(_DEPENDENT_TABLES[name][0]).alias("id_beneficiario")
        counts = (
            vars(tables)[name]
            .groupBy(subscriber_id)
            .agg(F.count("*").alias(count_column))
        )
        receipts = receipts.join(counts, "id_beneficiario", "left")
    return receipts.select("id_beneficiario", "last_month", *_COUNT_COLUMNS).fillna(
        0, list(_COUNT_COLUMNS)
    )


def _remove_erased_records(tables: Tables, erased: DataFrame) -> dict[str, DataFrame]:
    retained = {}
    for name, (foreign_key, parent_key) in _DEPENDENT_TABLES.items():
        df = vars(tables)[name]
        erased_keys = erased.select(F.col(parent_key).alias(foreign_key)).distinct()
        retained[name] = salted_join(df, erased_keys, foreign_key, "left_anti").select(
            *df.columns
        )

    requests = tables.report_requests
    matches = salted_join(
        _explode_request_installations(requests),
        erased.select("instalacao").distinct(),
        "instalacao",
    )
    removals = matches.groupBy("request_id").agg(
        F.expr("collect_list(instalacao) AS struck")
    )
    retained_installations = F.expr(
        "filter(installations, listed -> NOT coalesce(array_contains(struck, listed), false))"
    )
    updated = requests.join(removals, "request_id", "left").withColumn(
        "installations", retained_installations
    )
    return retained | {"report_requests": updated.drop("struck")}
