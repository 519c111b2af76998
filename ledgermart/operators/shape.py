"""Helpers for reshaping, converting and validating DataFrames."""

from collections.abc import Callable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from ledgermart.functions.conversions import convert
from ledgermart.functions.text import column_named, truncate_text

Conversion = Callable[[Column], Column] | str


def with_pushdown_barrier(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add expensive columns and block predicate pushdown so that filters don't recompute them.

    Catalyst pushes a filter below a projection by inlining the projected expression, which would
    parse a document once per condition. Filters on a generator's output are never pushed down.
    As with `withColumns`, a new column replaces an existing one with the same name.
    """
    values = F.struct(*(value.alias(name) for name, value in columns.items()))
    packed_df = df.withColumn("_values", values).drop(*columns)
    return packed_df.selectExpr("*", "inline(array(_values))").drop("_values")


def assert_rows(df: DataFrame, condition: Column, error_message: Column) -> DataFrame:
    """Fail the job with `error_message` if a row does not satisfy `condition`.

    Every row of the final result is checked, regardless of which columns are selected.
    """
    assertion = F.when(condition, True).otherwise(F.raise_error(error_message))
    return (
        with_pushdown_barrier(df, {"_passed": assertion})
        .where("_passed")
        .drop("_passed")
    )


def convert_columns(df: DataFrame, conversions: Mapping[str, Conversion]) -> DataFrame:
    """Replace each named column by applying a function or converting it to a target type."""

    def apply_conversion(column: Column, conversion: Conversion) -> Column:
        if isinstance(conversion, str):
            return convert(column.cast("string"), conversion)
        return conversion(column)

    return df.withColumns(
        {
            name: apply_conversion(column_named(name), conversion)
            for name, conversion in conversions.items()
        }
    )


def truncate_strings(df: DataFrame, width: int) -> DataFrame:
    """Truncate every string column to `width` code points for display."""
    string_cols = [name for name, dtype in df.dtypes if dtype == "string"]
    return convert_columns(
        df, dict.fromkeys(string_cols, lambda column: truncate_text(column, width))
    )


def union_with_label(tables: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    """Union DataFrames with the same schema, prepending each one's name as `label_col`."""
    labelled_dfs = (
        df.select(F.lit(name).alias(label_col), "*") for name, df in tables.items()
    )
    return reduce(DataFrame.unionByName, labelled_dfs)


def nest_columns(df: DataFrame, struct_name: str) -> DataFrame:
    """Nest columns named `<struct_name>.<field>` into a single struct column, placed last."""
    prefix = f"{struct_name}."
    other_cols = [
        column_named(column) for column in df.columns if not column.startswith(prefix)
    ]
    struct_fields = [
        column_named(column).alias(column.removeprefix(prefix))
        for column in df.columns
        if column.startswith(prefix)
    ]
    return df.select(*other_cols, F.struct(*struct_fields).alias(struct_name))


def flatten_structs(df: DataFrame) -> DataFrame:
    """Recursively flatten structs into columns with dotted names, as relational tables require."""

    def flatten_column(column: Column, name: str, dtype: DataType) -> list[Column]:
        if not isinstance(dtype, StructType):
            return [column.alias(name)]
        return [
            leaf
            for field in dtype
            for leaf in flatten_column(
                column[field.name], f"{name}.{field.name}", field.dataType
            )
        ]

    return df.select(
        [
            leaf
            for field in df.schema
            for leaf in flatten_column(
                column_named(field.name), field.name, field.dataType
            )
        ]
    )
