"""Small test corpora and helpers. All texts are synthetic."""

import random

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from sunledger.llm.tokenizing import resolve_vocabulary_path


def random_text(seed: int, num_words: int) -> str:
    """Generate random words. Texts with different seeds are unlikely to share a 5-gram."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(["ka", "lo", "mé", "ru", "sta", "vin", "o", "dra"], k=4))
        for _ in range(num_words)
    )


LONG_TEXT = random_text(900, 60_000)
# Nulls, empty texts, a very long text, a tie, a duplicate row, an id with two texts, and int64 boundary ids.
EDGE_CASE_ROWS = [
    (None, "a row without an id"),
    (None, None),
    (1, None),
    (2, ""),
    (3, " \n\t"),
    (4, LONG_TEXT),
    (5, random_text(901, 80)),
    (6, random_text(901, 80)),
    (7, random_text(902, 80)),
    (7, random_text(902, 80)),
    (8, "an earlier version"),
    (8, "the version that sorts last"),
    (-(2**63), "nul \0 and 😀 and ǅ"),
    (2**63 - 1, "x"),
]


def standing(rows: list[tuple]) -> dict[int, str]:
    """Map each non-null document id to its lexicographically greatest text, treating null text as empty."""
    return dict(
        sorted((doc_id, text or "") for doc_id, text in rows if doc_id is not None)
    )


def documents(spark: SparkSession, rows: list[tuple], *extra_columns: str) -> DataFrame:
    """Create a multi-partition (doc_id, text) DataFrame, with unsortable `extra_columns` to test name collisions."""
    docs = table(spark, rows, doc_id=pa.int64(), text=pa.string())
    return docs.withColumns(
        {name: F.create_map(F.lit("not"), F.lit("ours")) for name in extra_columns}
    )


def table(
    spark: SparkSession, rows: list[tuple], **column_types: pa.DataType
) -> DataFrame:
    """Create a three-partition DataFrame with the given rows and column types."""
    arrow_table = pa.Table.from_pylist(
        [dict(zip(column_types, row, strict=True)) for row in rows],
        pa.schema(column_types),
    )
    return spark.createDataFrame(arrow_table).repartition(3)


def read_shared_rows(source: str, table_name: str, *columns: str) -> list[tuple]:
    """Read the given columns of a shared table as tuples."""
    arrow_table = pq.read_table(f"{source}/{table_name}.parquet", columns=list(columns))
    return list(zip(*arrow_table.to_pydict().values(), strict=True))


def run_sql(source: str, table_name: str, sql: str) -> pa.Table:
    """Run a DuckDB query against one shared table."""
    with duckdb.connect() as connection:
        connection.read_parquet(f"{source}/{table_name}.parquet").create_view(
            table_name
        )
        return connection.sql(sql).to_arrow_table()


def load_reference_tokenizer(vocabulary: str) -> Tokenizer:
    """Load a tokenizer directly with the `tokenizers` library, bypassing our tokenization code."""
    tokenizer = Tokenizer.from_file(resolve_vocabulary_path(vocabulary))
    tokenizer.encode_special_tokens = True
    return tokenizer


def reference_token_ids(
    vocabulary: str, texts: dict[int, str], end_id: int
) -> dict[int, list[int]]:
    """Encode each full text with the reference tokenizer and append `end_id`."""
    encodings = load_reference_tokenizer(vocabulary).encode_batch(
        list(texts.values()), add_special_tokens=False
    )
    return {
        doc_id: [*encoding.ids, end_id]
        for doc_id, encoding in zip(texts, encodings, strict=True)
    }
