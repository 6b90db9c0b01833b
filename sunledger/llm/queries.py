"""Queries that run each operator on a full table from a source folder, using production parameters.

Each report has one narrow row per document, page or piece. Large outputs, such as token ids and cleaned text, are
reported as checksums. Where DuckDB can express a report, the reference SQL is defined next to it for the tests.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sunledger.llm.capture_index import index_captures
from sunledger.llm.corpus import read_table
from sunledger.llm.decontamination import find_leaks
from sunledger.llm.exact_dedup import find_copies
from sunledger.llm.jaccard_join import join_similar
from sunledger.llm.labelled import is_held_out
from sunledger.llm.packing import split_into_pieces, pack_pieces
from sunledger.llm.quality import CompressionClassifier
from sunledger.llm.repeated_spans import remove_repeated_spans
from sunledger.llm.sharding import write_shards
from sunledger.llm.token_files import read_token_files, write_token_files
from sunledger.llm.tokenizing import resolve_vocabulary_path
from sunledger.llm.toxicity import ToxicityClassifier
from sunledger.llm.warc import read_archives, write_archives
from sunledger.sources.workspace import resolve_job_folder

QUALITY_THRESHOLD = 0.3
TOXICITY_THRESHOLD = 0.5
SEQUENCE_TOKENS = 1024


def stored_token_ids(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write token ids to Simple-8b files, read them back, and return one summary row per document."""
    folder = resolve_job_folder(spark, output, "token-files")
    write_token_files(
        read_table(spark, source, "documents"),
        folder,
        resolve_vocabulary_path("word_bpe_49k.json"),
        end_id=1,
    )
    return read_token_files(spark, folder).selectExpr(
        "doc_id", "start", "n_tokens", "crc32(ids) AS ids_crc32"
    )


def quality_scores(spark: SparkSession, source: str) -> DataFrame:
    """Train the quality classifier on labels outside the held-out fold and score every document."""
    docs_df = read_table(spark, source, "documents")
    model = CompressionClassifier.fit(docs_df, read_table(spark, source, "labels"))
    return _predict_labels(docs_df, model.score(docs_df), QUALITY_THRESHOLD)


def toxicity_scores(spark: SparkSession, source: str) -> DataFrame:
    """Train the toxicity lexicon on labels outside the held-out fold and score every document."""
    docs_df = read_table(spark, source, "documents")
    model = ToxicityClassifier.fit(docs_df, read_table(spark, source, "labels"))
    return _predict_labels(docs_df, model.score(docs_df), TOXICITY_THRESHOLD)


def _predict_labels(docs_df: DataFrame, score: Column, threshold: float) -> DataFrame:
    scored_df = docs_df.select(
        "doc_id", is_held_out().alias("held_out"), score.alias("score")
    )
    return scored_df.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


ARCHIVED_PAGES_SQL = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha1(coalesce(html, '')) AS payload_digest,
           CASE WHEN strlen(html) >= 1000 THEN nullif(max(page_id) OVER (PARTITION BY html), page_id) END AS refers_to
    FROM pages
)
SELECT page_id, payload_bytes, payload_digest,
       CASE WHEN refers_to IS NULL THEN 'response' ELSE 'revisit' END AS record_type, refers_to
FROM payloads
"""


def archived_pages(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write pages to WARC archives, read them back, and return each record with its capture index position."""
    folder = resolve_job_folder(spark, output, "archives")
    write_archives(read_table(spark, source, "pages"), folder)
    return index_captures(read_archives(spark, folder)).select(
        *("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"),
        *("url_key", "capture_number", "key_range", "position"),
    )


def benchmark_leaks(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's contamination flag, leaked benchmark item count and highest-coverage item."""
    docs_df = read_table(spark, source, "documents")
    leaks_df = find_leaks(docs_df, read_table(spark, source, "benchmark"))
    leak_stats_df = leaks_df.groupBy("doc_id").agg(
        F.expr("count(*) AS n_items"),
        F.expr("max(coverage) AS coverage"),
        F.expr("min_by(item_id, struct(-coverage, item_id)) AS item_id"),
    )
    doc_ids_df = docs_df.select("doc_id").dropna().distinct()
    return doc_ids_df.join(leak_stats_df, "doc_id", "left").selectExpr(
        "doc_id",
        "n_items IS NOT NULL AS contaminated",
        "coalesce(n_items, 0) AS n_items",
        "coalesce(coverage, 0) AS coverage",
        "item_id",
    )


EXACT_DUPLICATES_SQL = r"""
WITH normalised AS (
    SELECT doc_id, length(coalesce(text, '')) AS code_points,
           regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS content
    FROM documents
)
SELECT doc_id, first_value(doc_id) OVER (PARTITION BY content ORDER BY code_points DESC, doc_id) AS keep_id,
       count(*) OVER (PARTITION BY content) AS group_size, doc_id = keep_id AS kept, sha256(content) AS text_sha256
FROM normalised
"""


def exact_duplicates(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's exact-duplicate group and the document retained from that group."""
    duplicates_df = find_copies(read_table(spark, source, "documents"))
    return duplicates_df.withColumn("text_sha256", F.lower(F.hex("digest"))).drop(
        "digest"
    )


def repeated_passages(spark: SparkSession, source: str) -> DataFrame:
    """Return how much of each document repeats earlier documents, with a digest of the remaining bytes."""
    return remove_repeated_spans(read_table(spark, source, "documents")).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def near_duplicates(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's near-duplicate cluster and its number of similar documents."""
    return join_similar(read_table(spark, source, "documents"))


def sharded_documents(
    spark: SparkSession, source: str, output: str | None = None, num_shards: int = 64
) -> DataFrame:
    """Write the documents to shards and return each document's shard, slot and size in bytes."""
    folder = resolve_job_folder(spark, output, "shards")
    sharded_df = write_shards(
        read_table(spark, source, "documents"), folder, range(num_shards)
    )
    return sharded_df.selectExpr(
        "doc_id", "shard", "slot", "bigint(coalesce(octet_length(text), 0)) AS n_bytes"
    )


def training_pieces(docs_df: DataFrame) -> DataFrame:
    """Split documents into pieces that fit in a training sequence, each with its token ids and their checksum."""
    pieces_df = split_into_pieces(
        docs_df,
        resolve_vocabulary_path("byte_bpe_50k.json"),
        end_id=2,
        capacity=SEQUENCE_TOKENS,
    )
    return pieces_df.withColumn("ids_crc32", F.crc32("ids"))


def packed_sequences(spark: SparkSession, source: str) -> DataFrame:
    """Pack document pieces into training sequences and return each piece's sequence and position within it."""
    return pack_pieces(
        training_pieces(read_table(spark, source, "documents")).drop("ids"),
        SEQUENCE_TOKENS,
    )
