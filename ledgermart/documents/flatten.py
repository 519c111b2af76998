"""Flatten JSON documents of arbitrary structure and depth.

A *leaf* is any non-object value. Arrays are not exploded, and empty objects produce no leaves.
Rows are flattened independently, without a shuffle. Rows with no parseable document are dropped.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgermart.functions.json_tree import extract_leaves, unescape_key
from ledgermart.functions.text import column_named
from ledgermart.operators.shape import with_pushdown_barrier


def with_leaves(df: DataFrame, json_col: str = "data") -> DataFrame:
    """Replace `json_col` with a `leaves` column, dropping rows that cannot be parsed."""
    parsed_df = with_pushdown_barrier(
        df, {"leaves": extract_leaves(column_named(json_col))}
    )
    return parsed_df.where("leaves IS NOT NULL").drop(json_col)


def leaves_by_pointer() -> Column:
    """Convert `leaves` to a map from JSON Pointer to a struct with a nullable `text` field."""
    return F.map_from_arrays("leaves.pointer", F.arrays_zip("leaves.text"))


def flatten_by_path(
    df: DataFrame,
    key_cols: Sequence[str],
    separator: str = "_",
    json_col: str = "data",
    prefix: str = "",
) -> DataFrame:
    """Return one row per document and `name`, which joins any `prefix` and the path by `separator`.

    If leaf names collide, `value` comes from the last leaf in document order.
    """
    grouped_df = _group_leaves_by_name(
        df, key_cols, json_col, lambda pointer: pointer_to_name(pointer, separator)
    )
    name = F.concat(F.lit(prefix and prefix + separator), "name").alias("name")
    return grouped_df.select(
        *key_cols, name, F.element_at("alike", -1)["text"].alias("value")
    )


def flatten_by_parent(
    df: DataFrame,
    key_cols: Sequence[str],
    top_prefix: str = "_",
    json_col: str = "data",
) -> DataFrame:
    """Return one row per document and `name`, which is the parent key followed by the leaf key.

    Leaves with the same name are processed in document order. A leaf is appended to `leaf_values`
    if its parent object also contains the previous leaf, at any depth; otherwise it starts a new
    list that replaces the old one.
    """

    def build_name(pointer: Column) -> Column:
        last_two_keys = F.substring_index(pointer, "/", -2)
        prefix = F.when(last_two_keys == pointer, top_prefix).otherwise("")
        return F.concat(
            prefix, unescape_key(F.replace(last_two_keys, F.lit("/"), F.lit(".")))
        )

    def append_or_reset(acc: Column, leaf: Column) -> Column:
        parent_path = F.regexp_extract(leaf["pointer"], "(?s)^.*/", 0)
        prev_in_parent = F.try_element_at(acc, F.lit(-1))["pointer"].startswith(
            parent_path
        )
        return F.when(prev_in_parent, F.array_append(acc, leaf)).otherwise(
            F.array(leaf)
        )

    merged_leaves = F.aggregate("alike", F.slice("alike", 1, 0), append_or_reset)
    output_leaves = F.when(F.size("alike") == 1, F.col("alike")).otherwise(
        merged_leaves
    )
    grouped_df = _group_leaves_by_name(df, key_cols, json_col, build_name)
    return grouped_df.select(
        *key_cols, "name", output_leaves["text"].alias("leaf_values")
    )


def pointer_to_name(pointer: Column, separator: str) -> Column:
    """Unescape the keys of a JSON Pointer and join them with `separator`."""
    escaped_separator = F.lit(separator.replace("~", "~0"))
    return unescape_key(
        F.replace(F.substr(pointer, F.lit(2)), F.lit("/"), escaped_separator)
    )


def _group_leaves_by_name(
    df: DataFrame,
    key_cols: Sequence[str],
    json_col: str,
    name_fn: Callable[[Column], Column],
) -> DataFrame:
    """Return one row per document and `name`, with the leaves sharing that name in `alike`."""
    sorted_leaves = F.col("ordered")
    group_starts = F.col("starts")

    def to_sort_entry(leaf: Column, position: Column) -> Column:
        return F.struct(
            name_fn(leaf["pointer"]).alias("name"), position, leaf.alias("leaf")
        )

    def mark_group_start(entry: Column, index: Column) -> Column:
        return F.when(
            ~entry["name"].eqNullSafe(F.get(sorted_leaves, index - 1)["name"]), index
        )

    def slice_group(start: Column, group_index: Column) -> Column:
        end = F.coalesce(F.get(group_starts, group_index + 1), F.size(sorted_leaves))
        return F.slice(sorted_leaves, start + 1, end - start)

    return (
        with_leaves(df, json_col)
        .select(
            *key_cols,
            F.sort_array(F.transform("leaves", to_sort_entry)).alias("ordered")
        )
        .withColumn(
            "starts", F.array_compact(F.transform(sorted_leaves, mark_group_start))
        )
        .select(
            *key_cols,
            F.explode(F.transform(group_starts, slice_group)).alias("stretch")
        )
        .select(
            *key_cols,
            F.expr("stretch[0].name AS name"),
            F.expr("stretch.leaf AS alike")
        )
    )
