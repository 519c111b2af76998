"""Flatten JSON documents into a wide table with one typed column per leaf path."""

import re
from collections import Counter
from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from ledgermart.documents.flatten import pointer_to_name, with_leaves
from ledgermart.functions.json_text import NUMBER
from ledgermart.storage.workspace import materialize

OTHER_LEAVES = "other_leaves"


def flatten_wide(
    df: DataFrame, key_cols: Sequence[str], separator: str = "_", json_col: str = "data"
) -> DataFrame:
    """Return one row per parseable document and one column per leaf path.

    Each column has its JSON Pointer as a comment and uses the majority type of its values, so a few
    malformed values do not widen it to string. Values that do not fit the type are preserved in
    `other_leaves`, a JSON object keyed by pointer. The paths are collected to the driver because
    they define the output schema.
    """
    leaves_df = materialize(with_leaves(df, json_col).select(*key_cols, "leaves"))
    paths = sorted(_infer_path_types(leaves_df, separator).collect())
    names = _sanitize_column_names(
        [path.name for path in paths], taken=[*key_cols, OTHER_LEAVES]
    )

    leaf_map = F.col("texts")
    columns = [
        _cast_lossless(leaf_map[path.pointer], path.dtype).alias(
            name, metadata={"comment": path.pointer}
        )
        for path, name in zip(paths, names)
    ]
    mismatches = _collect_type_mismatches(leaf_map, paths)
    leaf_map_df = leaves_df.withColumn(
        "texts", F.map_from_arrays("leaves.pointer", "leaves.text")
    )
    return leaf_map_df.select(
        *key_cols, *columns, F.to_json(mismatches).alias(OTHER_LEAVES)
    )


def _infer_path_types(leaves_df: DataFrame, separator: str) -> DataFrame:
    text = F.col("text")
    needs_double = F.isnull(_cast_lossless(text, "bigint")) & F.isnotnull(
        _cast_lossless(text, "double")
    )
    dtype = (
        F.when(F.expr("2 * count_if(kind = 'boolean') > count(text)"), "boolean")
        .when(F.expr("2 * count_if(kind = 'number') <= count(text)"), "string")
        .when(F.bool_or(needs_double), "double")
        .otherwise("bigint")
    )
    return (
        leaves_df.select(F.inline("leaves"))
        .groupBy("pointer")
        .agg(dtype.alias("dtype"))
        .withColumn("name", pointer_to_name(F.col("pointer"), separator))
    )


def _cast_lossless(text: Column, dtype: str) -> Column:
    """Cast a leaf's text to `dtype`, returning null if the cast is invalid or lossy."""
    if dtype == "string":
        return text
    value = text.try_cast(dtype)
    if dtype == "boolean":
        return F.when(text.isin("true", "false"), value)
    if dtype == "bigint":
        return F.when(text.rlike(r"^-?(?:0|[1-9]\d{0,17})\z"), value)
    return F.when(text.rlike(rf"^{NUMBER}\z") & (F.abs(value) < 2**53), value)


def _collect_type_mismatches(leaf_map: Column, paths: Sequence[Row]) -> Column:
    """Return a map of the leaves that cannot be losslessly cast to their column's type."""
    dtypes = {path.pointer: path.dtype for path in paths if path.dtype != "string"}
    mismatches = [
        F.when(F.isnull(_cast_lossless(leaf_map[pointer], dtype)), leaf_map[pointer])
        for pointer, dtype in dtypes.items()
    ]
    mismatch_map = F.map_from_arrays(F.lit(list(dtypes)), F.array(mismatches)).cast(
        "map<string, string>"
    )
    return F.map_filter(mismatch_map, lambda _, text: text.isNotNull())


def _sanitize_column_names(
    raw_names: Sequence[str], taken: Collection[str]
) -> list[str]:
    """Replace non-word characters with underscores and number case-insensitive duplicates."""
    name_counts = Counter(name.lower() for name in taken)
    names = []
    for raw_name in raw_names:
        name = base = re.sub(r"\W", "_", raw_name) or "_"
        while name_counts[name.lower()]:
            name_counts[base.lower()] += 1
            name = f"{base}_{name_counts[base.lower()]}"
        name_counts[name.lower()] += 1
        names.append(name)
    return names
