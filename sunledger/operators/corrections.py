"""Validate, deduplicate and apply the utility's corrections to readings."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sunledger.columns import (
    KWH_TEXT_COLUMNS,
    QUARANTINE_REASON,
    READING_INSTALLATION,
    READING_COLUMNS,
)
from sunledger.functions.periods import month_number
from sunledger.operators.monthly import INSTALLATION_MONTH_KEY, with_installation_month
from sunledger.operators.sizes import fits_one_task
from sunledger.operators.skew import stage_if_needed, salted_join
from sunledger.operators.statement import accepted

# Maximum number of 64-bit words in the bitmap of changed installation-months.
_BITMAP_WORDS = 1 << 20
_QUARANTINE_REASON_SQL = f"""
    CASE WHEN {READING_INSTALLATION} IS NULL THEN 'no_installation'
         WHEN mes_ano IS NULL THEN 'no_month'
         WHEN change_type IS NULL OR change_type NOT IN ('upsert', 'delete') THEN 'unknown_type'
    END"""


def validate_changes(changes: DataFrame) -> DataFrame:
    """Add a `quarantine_reason` to the changes that cannot be applied."""
    return changes.withColumn(QUARANTINE_REASON, F.expr(_QUARANTINE_REASON_SQL))


def is_backdated(months: int = 3) -> Column:
    """Return whether a change was issued more than `months` calendar months after the month it corrects."""
    return month_number("changed_at") - month_number("mes_ano") > months


def standing_changes(changes: DataFrame) -> DataFrame:
    """Return the latest valid change for each installation and month, breaking ties by highest id.

    `change_count` is the number of valid changes for that key. Also supports streaming DataFrames.
    """
    return (
        with_installation_month(accepted(validate_changes(changes)))
        .groupBy(*INSTALLATION_MONTH_KEY)
        .agg(
            F.expr(
                f"max(struct(changed_at, change_id, change_type, mes_ano, {', '.join(KWH_TEXT_COLUMNS)})) AS winner"
            ),
            F.expr("count(*) AS change_count"),
        )
        .selectExpr(*INSTALLATION_MONTH_KEY, "winner.*", "change_count")
    )


def filter_unchanged(
    latest_changes: DataFrame, df: DataFrame, *, few: bool = False
) -> DataFrame:
    """Return the rows of `df` with no match in `latest_changes` on `instalacao` and `month_start`.

    Set `few` to broadcast a change set that is known to be small. Otherwise, large tables are pre-filtered at scan
    time with a bitmap of changed key hashes, so only possible matches are shuffled for the exact anti join.
    """
    changed_keys = latest_changes.select(*INSTALLATION_MONTH_KEY)
    if few or fits_one_task(df):
        return df.join(
            F.broadcast(changed_keys) if few else changed_keys,
            INSTALLATION_MONTH_KEY,
            "left_anti",
        )
    key_hash = f"xxhash64({', '.join(INSTALLATION_MONTH_KEY)})"
    word_index = F.expr(f"pmod({key_hash} >> 6, {_BITMAP_WORDS})")
    bit_mask = f"shiftleft(1L, int({key_hash} & 63))"
    bitmap = changed_keys.groupBy(word_index.alias("_word")).agg(
        F.expr(f"bit_or({bit_mask}) AS _bits")
    )
    df = stage_if_needed(df)
    with_bitmap = df.withColumn("_word", word_index).join(
        F.broadcast(bitmap), "_word", "left"
    )
    is_bit_unset = F.expr(f"(coalesce(_bits, 0) & {bit_mask}) = 0")
    candidates = with_bitmap.where(~is_bit_unset).select(*df.columns)
    false_positives = salted_join(
        candidates, changed_keys, INSTALLATION_MONTH_KEY, "left_anti", like=df
    )
    return false_positives.unionByName(
        with_bitmap.where(is_bit_unset).select(*df.columns)
    )


def upserted_readings(latest_changes: DataFrame) -> DataFrame:
    """Return the upserts in `latest_changes` as readings, each with its `change_id`."""
    upserts = latest_changes.where("change_type = 'upsert'").withColumnRenamed(
        "instalacao", READING_INSTALLATION
    )
    return upserts.select(*READING_COLUMNS, "change_id")


def apply_changes(readings: DataFrame, latest_changes: DataFrame) -> DataFrame:
    """Apply the upserts and deletes in `latest_changes` to `readings`, matching on installation and month."""
    unchanged = filter_unchanged(
        latest_changes, with_installation_month(readings)
    ).drop(*INSTALLATION_MONTH_KEY)
    return unchanged.unionByName(
        upserted_readings(latest_changes), allowMissingColumns=True
    )
