"""Pseudonymized copies of the subscriber and reading tables for analytics."""

import hashlib
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sunledger.columns import READING_INSTALLATION, RECEIVED_KWH
from sunledger.functions.texts import KEY_SEPARATOR, extract_digits, installation_of
from sunledger.functions.totals import overflow_safe_sum
from sunledger.operators.cleaning import key_installations, normalize_readings
from sunledger.operators.skew import salted_join
from sunledger.session import run_concurrently
from sunledger.sources.published import PublishedTable
from sunledger.sources.tables import Source, load_tables
from sunledger.sources.workspace import resolve_job_folder

_TOKEN_LENGTH = 32
# The block size of SHA-256, and the inner and outer pad of HMAC (RFC 2104).
_BLOCK_BYTES, _PADS = 64, (0x36, 0x5C)


def pseudonymize_subscribers(
    spark: SparkSession, source: Source, output: str | None = None, *, secret: str
) -> DataFrame:
    """Publish subscribers and readings to `<output>` with installations, tax ids and names tokenized.

    A token is a keyed hash of the field type and value, so statements built from the copies give the same figures,
    and a dictionary attack requires the secret. Tax ids are normalized to digits, and nulls are preserved. Returns
    each subscriber's tokens, reading count and total energy, computed only from the copies. On the command line,
    the secret is read from the SUNLEDGER_SECRET environment variable.
    """
    tables = load_tables(spark, source, "beneficiaries", "readings")
    tokenize = _tokenizer(spark, secret)
    installation_token = tokenize(
        "installation", installation_of("cpf_numero_instalacao")
    )
    tokens = {
        "cpf_numero_instalacao": F.concat(F.lit(KEY_SEPARATOR), installation_token),
        "cpf_cnpj_beneficiario": tokenize(
            "tax id", F.nullif(extract_digits("cpf_cnpj_beneficiario"), F.lit(""))
        ),
        "nome_beneficiario": tokenize("name", F.col("nome_beneficiario")),
    }
    masked = {
        "beneficiaries": tables.beneficiaries.withColumns(tokens),
        "readings": tables.readings.withColumn(
            READING_INSTALLATION, tokenize("installation", F.col(READING_INSTALLATION))
        ),
    }
    folder = resolve_job_folder(spark, output, "pseudonymize_subscribers")
    targets = {name: PublishedTable(spark, f"{folder}/{name}") for name in masked}
    drafts = run_concurrently(
        spark, lambda name: targets[name].draft(masked[name]), targets
    )
    for target, draft in zip(targets.values(), drafts, strict=True):
        target.publish(draft)
    return _compute_control_totals(
        targets["beneficiaries"].read(), targets["readings"].read()
    )


def _tokenizer(spark: SparkSession, secret: str) -> Callable[[str, Column], Column]:
    """Build an HMAC-SHA-256 tokenizer from Spark built-ins. The key is passed as data to keep it out of plans and logs."""
    if not secret:
        raise ValueError("the secret must not be empty")
    key = secret.encode()
    key = (hashlib.sha256(key).digest() if len(key) > _BLOCK_BYTES else key).ljust(
        _BLOCK_BYTES, b"\0"
    )
    padded_keys = (
        pa.table({"key": [bytes(byte ^ pad for byte in key)]}) for pad in _PADS
    )
    inner_key, outer_key = (
        spark.createDataFrame(table).scalar() for table in padded_keys
    )

    def tokenize(field_type: str, value: Column) -> Column:
        message = F.concat(F.lit(f"{field_type}:"), value).cast("binary")
        digest = F.sha2(
            F.concat(outer_key, F.unhex(F.sha2(F.concat(inner_key, message), 256))), 256
        )
        return F.substring(digest, 1, _TOKEN_LENGTH)

    return tokenize


def _compute_control_totals(subscribers: DataFrame, readings: DataFrame) -> DataFrame:
    totals = (
        normalize_readings(readings)
        .groupBy(F.col(READING_INSTALLATION).alias("instalacao"))
        .agg(
            F.count("*").alias("reading_count"),
            overflow_safe_sum(f"coalesce({RECEIVED_KWH}, 0)").alias("total_kwh"),
        )
    )
    return salted_join(
        key_installations(subscribers), totals, "instalacao", "left"
    ).selectExpr(
        "id_beneficiario",
        "instalacao",
        "cpf_cnpj_beneficiario",
        "nome_beneficiario",
        "coalesce(reading_count, 0) AS reading_count",
        "IF(reading_count IS NULL, 0, total_kwh) AS total_kwh",
    )
