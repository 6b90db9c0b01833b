"""Nest rows into arrays, pages and JSON documents."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sunledger.operators.ordering import OrderedGroups, agg_preceding
from sunledger.operators.sizes import estimate_partition_count
from sunledger.operators.skew import hot_keys, is_hot_key, lookup_join, stage_if_needed
from sunledger.sources.workspace import stage

JSON_OPTIONS = {"ignoreNullFields": "true", "dateFormat": "yyyy-MM-dd"}


def json_records(df: DataFrame, fields: Iterable[str] | None = None) -> DataFrame:
    """Add `record_json`: the given columns (all by default) serialized as a JSON object, omitting null fields."""
    record = F.expr(f"struct({', '.join(fields or df.columns)})")
    return df.withColumn("record_json", F.to_json(record, JSON_OPTIONS))


def nest_sections(
    sections: Mapping[str, DataFrame],
    group_cols: Sequence[str] = (),
    keys_df: DataFrame | None = None,
    part_size: int | None = None,
) -> DataFrame:
    """Group by `group_cols` and collect each section's remaining columns into a sorted array of structs.

    `keys_df` lists groups that get a row even if they have no records. Each output row must fit in memory, so set
    `part_size` if `group_cols` does not bound the group size. Larger groups are then split into rows of roughly that
    many records, numbered in `part`, and the output is range-partitioned by group. All sections share one shuffle
    and need no join.
    """
    dfs = [] if keys_df is None else [keys_df.select(*group_cols)]
    for name, section_df in sections.items():
        fields = ", ".join(
            column for column in section_df.columns if column not in group_cols
        )
        dfs.append(section_df.selectExpr(*group_cols, f"struct({fields}) AS {name}"))
    union_df = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )
    if part_size is not None:
        union_df, group_cols = _split_into_parts(union_df, group_cols, part_size), [
            *group_cols,
            "part",
        ]
    return union_df.groupBy(*group_cols).agg(
        *(F.expr(f"sort_array(collect_list({name})) AS {name}") for name in sections)
    )


def _split_into_parts(
    df: DataFrame, group_cols: Sequence[str], part_size: int
) -> DataFrame:
    # Row IDs distinguish duplicate rows. Staging keeps them stable across task retries.
    df = stage(df.withColumn("_serial", F.monotonically_increasing_id()))
    large_groups = stage(
        df.groupBy(*group_cols)
        .agg(F.expr(f"ceil(count(*) / {part_size:d}) AS _parts"))
        .where("_parts > 1")
    )
    part_number = F.expr("int(pmod(xxhash64(_serial), coalesce(_parts, 1)) + 1)")
    parts_df = lookup_join(df, large_groups, list(group_cols), "left").withColumn(
        "part", part_number
    )
    num_partitions = estimate_partition_count(df)
    return (
        parts_df.repartitionByRange(num_partitions, *group_cols, "part")
        if num_partitions
        else parts_df.repartitionByRange(*group_cols, "part")
    )


def nest_rows(
    df: DataFrame, output_col: str, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Collect rows into one sorted array of structs per group. `group_cols` must bound the array size."""
    return nest_sections({output_col: df}, group_cols)


def nest_pages(
    df: DataFrame, output_col: str, group_cols: Sequence[str], page_size: int
) -> DataFrame:
    """Paginate groups of any size into numbered arrays of records, sorted by their columns from left to right.

    Groups that fit in one task are numbered and collected in a single shuffle. Only larger ones are range-partitioned.
    """

    def paginate(numbered_df: DataFrame) -> DataFrame:
        pages = numbered_df.selectExpr(
            *df.columns, f"int(position DIV {page_size:d} + 1) AS page_no"
        )
        return nest_rows(pages, output_col, [*group_cols, "page_no"])

    df, order_cols = stage_if_needed(df), [
        column for column in df.columns if column not in group_cols
    ]
    position = (
        F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_cols)) - 1
    )
    if not (skewed_keys := hot_keys(df, group_cols)):
        return paginate(df.withColumn("position", position))
    skewed_groups = OrderedGroups.of(
        df.where(is_hot_key(group_cols, skewed_keys)), group_cols, order_cols
    ).running(position=agg_preceding("sum", "1"))
    return paginate(
        df.where(~is_hot_key(group_cols, skewed_keys)).withColumn("position", position)
    ).union(paginate(skewed_groups.rows))


def json_document(
    sections: Mapping[str, DataFrame],
    group_cols: Sequence[str] = (),
    keys_df: DataFrame | None = None,
    part_size: int | None = None,
) -> DataFrame:
    """Serialize each `nest_sections` row to `report_json`, a JSON object with one key per non-empty section."""
    sections_sql = ", ".join(
        f"IF(size({name}) > 0, {name}, NULL) AS {name}" for name in sections
    )
    nested_df = nest_sections(sections, group_cols, keys_df, part_size)
    return nested_df.withColumn(
        "report_json", F.to_json(F.expr(f"struct({sections_sql})"), JSON_OPTIONS)
    ).drop(*sections)
