"""As-of (point-in-time) join."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgermart.operators.ordered import last_non_null, add_window_columns


def as_of_join(
    df: DataFrame,
    facts_df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    row_id: str,
    fact_id: str,
) -> DataFrame:
    """Join each row to the latest fact with the same keys at or before the row's time.

    Ties on time are broken by the highest `fact_id`. Null keys and times never match, and
    unmatched rows get nulls. `row_id` must uniquely identify the rows of `df`. The inputs are
    unioned, sorted per key and forward-filled, which avoids a many-to-many range join.
    """
    join_cols = [*keys, time_col]
    fact_struct = F.struct(
        *(name for name in facts_df.columns if name not in join_cols)
    )
    right_df = facts_df.dropna(subset=join_cols).select(
        *join_cols,
        F.lit(0).alias("_side"),
        F.col(fact_id).alias("_id"),
        fact_struct.alias("_fact")
    )
    left_df = df.withColumns({"_side": F.lit(1), "_id": F.col(row_id)})
    unioned_df = left_df.unionByName(right_df, allowMissingColumns=True)
    filled_df = add_window_columns(
        unioned_df,
        keys,
        [time_col, "_side", "_id"],
        _match=last_non_null(F.col("_fact")),
    )
    return filled_df.where("_side = 1").select(*df.columns, "_match.*")
