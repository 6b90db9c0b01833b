"""Skew-resistant exact deduplication using only Spark built-in functions.

Texts with a unique digest are resolved without being shuffled. The rest are aggregated in three steps, each of
which groups by the full content so that hash collisions never produce false duplicates:

1. each task partially aggregates its duplicates before the shuffle;
2. partial results are merged by digest and salt, which spreads a large group across several tasks;
3. salted results, at most one row per salt and content, are merged by digest.
"""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sunledger.llm.corpus import semi_join_ids, document_texts
from sunledger.operators.skew import salted_join, with_group_aggregates
from sunledger.sources.workspace import keeps_only_result, stage

_IGNORED_WHITESPACE = " \t\n\v\f\r"


def sha256(content: Column) -> Column:
    """Compute the binary SHA-256 digest of a UTF-8 string."""
    return F.unhex(F.sha2(content, 256))


@keeps_only_result
def find_copies(
    docs: DataFrame, salts: int = 64, digest: Callable[[Column], Column] = sha256
) -> DataFrame:
    """Return one row per document with `doc_id`, `keep_id`, `group_size`, `kept` and the binary content `digest`.

    Texts are duplicates if they are equal after removing ASCII whitespace. The one with the most code points is
    kept, with ties broken by smallest id. Null, empty and blank texts are duplicates of each other. Texts are never
    truncated, and empty input produces empty output. See `corpus` for how null ids, duplicate ids and extra
    columns are handled.
    """
    texts_df = document_texts(docs)
    content = reduce(
        lambda acc, char: F.replace(acc, F.lit(char)),
        _IGNORED_WHITESPACE,
        F.col("text"),
    )
    digests_df = stage(texts_df.select("doc_id", digest(content).alias("digest")))
    duplicate_digests_df = with_group_aggregates(
        digests_df, "digest", holders=F.count("*")
    ).where("holders > 1")
    candidates_df = semi_join_ids(
        texts_df, stage(duplicate_digests_df.select("doc_id"))
    )
    contents_df = candidates_df.select(
        "doc_id", F.length("text").alias("length"), content.alias("content")
    )
    contents_df = contents_df.withColumn("digest", digest(F.col("content")))
    groups_df = stage(_aggregate_by_content(contents_df, salts))

    # When a digest has no collisions, it is a sufficient join key to find a document's group.
    members_df = salted_join(
        digests_df, groups_df.where("content IS NULL").drop("content"), "digest", "left"
    )
    collisions_df = groups_df.where("content IS NOT NULL")
    if not collisions_df.isEmpty():
        resolved_df = salted_join(
            contents_df, collisions_df, ["digest", "content"]
        ).select(*members_df.columns)
        members_df = members_df.join(
            resolved_df.select("doc_id"), "doc_id", "left_anti"
        ).unionByName(resolved_df)
    return members_df.selectExpr(
        "doc_id",
        "coalesce(keep_id, doc_id) AS keep_id",
        "coalesce(group_size, 1) AS group_size",
        "coalesce(keep_id = doc_id, true) AS kept",
        "digest",
    )


def _aggregate_by_content(contents_df: DataFrame, salts: int) -> DataFrame:
    """Aggregate to one row per distinct content. `content` is set to null unless its digest has a collision."""
    # With one salt per task, the partial aggregation emits a single row per content and task.
    by_salt = contents_df.withColumn("salt", F.spark_partition_id() % salts).groupBy(
        "digest", "salt", "content"
    )
    partial_df = by_salt.agg(
        F.expr("min(struct(-length, doc_id)) AS winner"), F.expr("count(*) AS copies")
    )
    by_content = partial_df.repartition("digest").groupBy("digest", "content")
    groups_df = by_content.agg(
        F.expr("min(winner).doc_id AS keep_id"), F.expr("sum(copies) AS group_size")
    )
    return groups_df.withColumn(
        "content", F.expr("IF(count(*) OVER (PARTITION BY digest) > 1, content, NULL)")
    )
