"""Data quality checks for the subscriber register, and fuzzy matching of unmatched readings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sunledger.columns import READING_INSTALLATION
from sunledger.functions.texts import (
    KEY_SEPARATOR,
    MAX_INSTALLATION_LENGTH,
    extract_digits,
    significant_digits,
    tax_id,
)
from sunledger.operators.cleaning import key_installations
from sunledger.operators.sizes import estimate_partition_count
from sunledger.operators.skew import salted_join
from sunledger.sources.tables import Source, load_table, load_tables
from sunledger.sources.workspace import stage

# Single-edit variants of a number. A question mark is a wildcard for any digit.
_SUBSTITUTIONS_SQL = (
    "transform(sequence(1, length(core)), i -> overlay(core, '?', i, 1))"
)
_INSERTIONS_SQL = (
    "transform(sequence(1, length(core) + 1), i -> overlay(core, '?', i, 0))"
)
_DELETIONS_SQL = "transform(sequence(1, length(core)), i -> overlay(core, '', i, 1))"
# Approximate variant count per number. Only used to estimate the partition count.
_TYPICAL_VARIANT_COUNT = 16


def subscriber_register_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Report malformed or conflicting composite keys and tax ids, with one row per subscriber and issue."""
    subscribers = key_installations(load_table(spark, "beneficiaries", source))
    shared_installations = (
        subscribers.where("instalacao <> ''")
        .groupBy("instalacao")
        .count()
        .where("count > 1")
    )

    key = F.col("cpf_numero_instalacao")
    separator_count = F.regexp_count(key, F.lit(KEY_SEPARATOR))
    key_digits = extract_digits(F.substring_index(key, KEY_SEPARATOR, 1))
    tax_digits = extract_digits("cpf_cnpj_beneficiario")
    checks = {
        "no_installation": F.expr("coalesce(instalacao, '') = ''"),
        "no_separator": separator_count == 0,
        "extra_separator": separator_count > 1,
        "truncated": F.length(key) - F.instr(key, KEY_SEPARATOR)
        > MAX_INSTALLATION_LENGTH,
        "shared_installation": F.isnotnull("count"),
        "bad_tax_id": tax_id("cpf_cnpj_beneficiario").isNull(),
        "tax_id_mismatch": (separator_count > 0)
        & (key_digits != "")
        & (tax_digits != "")
        & (key_digits != tax_digits),
    }
    issues = F.explode(
        F.array(*(F.when(condition, issue) for issue, condition in checks.items()))
    )
    return (
        salted_join(subscribers, shared_installations, "instalacao", "left")
        .select("id_beneficiario", issues.alias("issue"), "instalacao")
        .where("issue IS NOT NULL")
    )


def recover_unmatched_installations(spark: SparkSession, source: Source) -> DataFrame:
    """Suggest subscribers for readings that are unmatched because of padding, a prefix or one mistyped digit.

    Both sides are exploded into wildcard variants and equi-joined. Two numbers share a variant if and only if
    their edit distance is at most one, so the join produces no false positives to filter out.
    """
    tables = load_tables(spark, source, "beneficiaries", "readings")
    subscribers = key_installations(tables.beneficiaries).select(
        "id_beneficiario", "instalacao"
    )
    registered = subscribers.selectExpr(
        f"instalacao AS {READING_INSTALLATION}", "true AS held"
    )
    unmatched = stage(
        registered.union(tables.readings.selectExpr(READING_INSTALLATION, "false"))
        .groupBy(READING_INSTALLATION)
        .agg(F.expr("count(*) AS reading_count"), F.expr("any(held) AS held"))
        .where("NOT held")
    )
    subscriber_variants = _explode_edit_variants(
        subscribers, "instalacao", _SUBSTITUTIONS_SQL
    )
    unmatched_variants = _explode_edit_variants(
        unmatched,
        READING_INSTALLATION,
        _SUBSTITUTIONS_SQL,
        _INSERTIONS_SQL,
        _DELETIONS_SQL,
    )
    # Force a sort-merge join: Spark's size estimate ignores the explode, so it would broadcast the variants.
    unmatched_variants = unmatched_variants.withColumnRenamed(
        "core", "sought_core"
    ).hint("merge")
    num_partitions = estimate_partition_count(
        subscribers, unmatched, growth=_TYPICAL_VARIANT_COUNT
    )
    matches = salted_join(
        subscriber_variants,
        unmatched_variants,
        "spelling",
        both=True,
        tasks=num_partitions,
    )
    return matches.selectExpr(
        READING_INSTALLATION,
        "id_beneficiario",
        "instalacao",
        "int(core <> sought_core) AS distance",
        "reading_count",
    ).distinct()


def _explode_edit_variants(
    df: DataFrame, installation_column: str, *edit_exprs: str
) -> DataFrame:
    # A number two or more digits over the maximum length cannot be within one edit of any installation.
    length_filter = f"length(core) BETWEEN 1 AND {MAX_INSTALLATION_LENGTH + 1}"
    normalized = df.withColumn("core", significant_digits(installation_column)).where(
        length_filter
    )
    return normalized.withColumn(
        "spelling", F.expr(f"explode(concat(array(core), {', '.join(edit_exprs)}))")
    )
