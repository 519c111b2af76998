"""Export a table as CSV files that are globally sorted when read in filename order."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgermart.operators.ordered import running_sum, add_window_columns
from ledgermart.sources.csv_files import write_csv


def export_sorted(df: DataFrame, sort_key: str, path: str) -> DataFrame:
    """Write rows sorted by a unique `sort_key` and numbered in `position`, and return them.

    Each task sorts and writes one key range. Nulls are written as empty fields and empty
    strings as "", so the two remain distinguishable.
    """
    numbered_df = add_window_columns(df, [], [sort_key], position=running_sum(F.lit(1)))
    export_df = numbered_df.select("position", *df.columns)
    write_csv(export_df.orderBy("position"), path)
    return export_df
