"""Helpers for documents that may have null or duplicate ids and arbitrary extra columns."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgermart.operators.joins import skew_safe_join

# Sentinel that replaces null ids so that they sort last.
MAX_DOC_ID = 2**63 - 1

_TYPES = {"doc_id": "long", "text": "string"}


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select `doc_id` and `text`, cast to the types that operators expect."""
    return PassthroughColumns(docs).rows.select("doc_id", "text")


def text_key() -> Column:
    """Return a hash of `text` to distinguish rows that share an id."""
    return F.xxhash64("text").alias("text_key")


class PassthroughColumns:
    """Temporarily aliases extra document columns to avoid name collisions inside an operator."""

    def __init__(self, docs: DataFrame) -> None:
        self._names = docs.columns
        self._aliases = [f"carried_{position}" for position in range(len(self._names))]
        for name in _TYPES:
            if name not in self._names:
                raise ValueError(f"documents need a column {name}")
            self._aliases[self._names.index(name)] = name
        cast_cols = {name: F.col(name).cast(dtype) for name, dtype in _TYPES.items()}
        self.rows = docs.toDF(*self._aliases).withColumns(cast_cols)
        self.schema: str = self.rows.schema.toNullable().toDDL()

    def column(self, name: str) -> Column:
        """Look up a column by its original name."""
        return F.col(self._aliases[self._names.index(name)])

    def restore(
        self, df: DataFrame, new_cols: Mapping[str, Column] | None = None
    ) -> DataFrame:
        """Restore the original column names and append `new_cols`, replacing same-named columns."""
        new_cols = new_cols or {}
        original_cols = [
            F.col(alias).alias(name)
            for alias, name in zip(self._aliases, self._names)
            if name.lower() not in new_cols
        ]
        return df.select(
            *original_cols, *(column.alias(name) for name, column in new_cols.items())
        )


def exclude_documents(docs: DataFrame, rejected_df: DataFrame) -> DataFrame:
    """Drop documents that match `rejected_df` on `doc_id` and `text_key`."""
    passthrough = PassthroughColumns(docs)
    join_keys = ["doc_id", "text_key"]
    keyed_df = passthrough.rows.select("*", text_key())
    return passthrough.restore(
        skew_safe_join(keyed_df, rejected_df.select(join_keys), join_keys, "left_anti")
    )
