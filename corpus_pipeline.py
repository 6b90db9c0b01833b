"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output, and the source table directory. The four filter
stages preserve their input columns, regardless of name. Every stage drops rows with a null `doc_id` and
deduplicates by id, as described in `sunledger.llm.corpus`. Null text is treated as empty, text is never
truncated, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from sunledger.llm.corpus import deduplicate_by_id, read_table, anti_join_ids
from sunledger.llm.decontamination import find_leaks
from sunledger.llm.exact_dedup import find_copies
from sunledger.llm.jaccard_join import join_similar
from sunledger.llm.packing import pack_pieces
from sunledger.llm.queries import SEQUENCE_TOKENS, TOXICITY_THRESHOLD, training_pieces
from sunledger.llm.toxicity import ToxicityClassifier
from sunledger.sources.workspace import keeps_only_result, release_staged


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a toxicity lexicon on the source labels and drop documents that score at or above the threshold."""
    model = ToxicityClassifier.fit(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels")
    )
    docs = deduplicate_by_id(docs)
    return docs.where(model.score(docs) < TOXICITY_THRESHOLD)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that differ only in whitespace, keeping the longest and breaking ties by smallest id."""
    return anti_join_ids(deduplicate_by_id(docs), find_copies(docs).where("NOT kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping the document with the smallest id in each cluster."""
    return anti_join_ids(
        deduplicate_by_id(docs), join_similar(docs).where("doc_id <> class_id")
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain at least half of a benchmark item."""
    return anti_join_ids(
        deduplicate_by_id(docs),
        find_leaks(docs, read_table(spark, sf_dir, "benchmark")),
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece, with its token `ids` and its position in a training sequence."""
    packed_df = pack_pieces(training_pieces(docs), SEQUENCE_TOKENS)
    return packed_df.select(
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
        "ids",
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_copies),
    ("jaccard_join", drop_near_copies),
    ("decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the source documents, materializing each result as Parquet for the next stage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage_fn in STAGES:
        previous_docs = docs
        docs = keeps_only_result(stage_fn)(spark, docs, sf_dir)
        release_staged(previous_docs)
    return docs
