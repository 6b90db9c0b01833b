"""Corpus table access and the null and duplicate handling shared by all operators.

Documents are keyed by an integer `doc_id`. Rows with a null id are dropped, since results could not reference them.
Rows with the same id are deduplicated, keeping the text that sorts last. Null text is treated as empty.
Operators read only the id and the text, so other columns may have any name.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Maximum size of a broadcast id bitmap, in 64-bit words. Covers up to 134 million consecutive ids.
MAX_BROADCAST_WORDS = 1 << 21


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read `<name>.parquet` from `source_dir`."""
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def deduplicate_by_id(
    df: DataFrame, key: str = "doc_id", content_col: str = "text"
) -> DataFrame:
    """Keep one row per non-null id, with all its columns. If there are no duplicates, only the ids are shuffled."""
    valid_df = df.where(F.col(key).isNotNull())
    if not valid_df.select(F.count(key) - F.count_distinct(key)).first()[0]:
        return valid_df
    struct_df = valid_df.select(key, content_col, F.struct("*").alias("row"))
    return (
        struct_df.groupBy(key)
        .agg(F.max_by("row", F.struct(content_col, F.to_json("row"))).alias("row"))
        .select("row.*")
    )


def document_texts(docs: DataFrame) -> DataFrame:
    """Return one row per document, with non-null `doc_id` and `text` columns."""
    return deduplicate_by_id(
        docs.selectExpr(
            "bigint(doc_id) AS doc_id", "coalesce(string(text), '') AS text"
        )
    )


def semi_join_ids(df: DataFrame, ids_df: DataFrame, key: str = "doc_id") -> DataFrame:
    """Return the rows of `df` whose key is in `ids_df`, with columns unchanged. `ids_df` is evaluated twice."""
    return _join_bitmap(df, ids_df, key, "left_semi")


def anti_join_ids(df: DataFrame, ids_df: DataFrame, key: str = "doc_id") -> DataFrame:
    """Return the rows of `df` whose key is not in `ids_df`, the complement of `semi_join_ids`."""
    return _join_bitmap(df, ids_df, key, "left_anti")


def _join_bitmap(df: DataFrame, ids_df: DataFrame, key: str, how: str) -> DataFrame:
    """Join against a bitmap of the ids, which keeps even large id sets small enough to broadcast.

    Above `MAX_BROADCAST_WORDS`, this falls back to a join that shuffles the texts.
    """
    word_idx = F.shiftright(key, 6)
    bit_mask = F.expr(f"shiftleft(1L, int({key} & 63))")
    bitmap_df = (
        ids_df.groupBy(word_idx.alias("word"))
        .agg(F.bit_or(bit_mask).alias("bits"))
        .alias("bitmap")
    )
    (max_words,) = ids_df.select(
        F.least(F.count(key), F.max(word_idx) - F.min(word_idx) + 1)
    ).first()
    is_set = F.expr(
        f"shiftright(rows.{key}, 6) = bitmap.word AND getbit(bitmap.bits, int(rows.{key} & 63)) = 1"
    )
    return df.alias("rows").join(
        F.broadcast(bitmap_df) if max_words <= MAX_BROADCAST_WORDS else bitmap_df,
        is_set,
        how,
    )
