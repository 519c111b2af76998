"""Crash-safe Parquet tables that are written incrementally in batches.

Each batch is written to its own subfolder and becomes visible to readers only once committed.
Batches that already exist are skipped, so replays are idempotent.
"""

from collections.abc import Sequence
from itertools import count
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgermart.functions.text import column_named
from ledgermart.operators.joins import skew_safe_join
from ledgermart.storage.files import SUCCESS_MARKER, Folder, validate_name

DELETED_COLUMN = "deleted"


class AppendTable:
    """An append-only table for a small number of large, named batches."""

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType | str | None = None
    ) -> None:
        self._folder = Folder(spark, path)
        self._schema = schema

    def batches(self) -> list[str]:
        """Return the names of the committed batches."""
        return [
            name.removeprefix("batch=") for name in self._folder.finished_datasets()
        ]

    def append(self, df: DataFrame, batch: int | str) -> None:
        """Append the rows, unless a batch with this name is already committed."""
        name = f"batch={validate_name(str(batch))}"
        if not self._folder.has(f"{name}/{SUCCESS_MARKER}"):
            self._folder.write_dataset(name, df)

    def read(self, batches: Sequence[int | str] | None = None) -> DataFrame:
        """Read all committed batches, or only those listed in `batches`."""
        names = self._folder.finished_datasets()
        if batches is not None:
            names = sorted({f"batch={batch}" for batch in batches} & set(names))
        if not names and self._schema is None:
            raise FileNotFoundError(f"nothing has been added to {self._folder.path}")
        if not names:
            return empty_table(self._folder.spark, self._schema)
        reader = self._folder.spark.read
        if self._schema is not None:
            reader = reader.schema(self._schema)
        return reader.parquet(*(f"{self._folder.path}/{name}" for name in names))


class Segment(NamedTuple):
    """A subfolder containing batches `first` through `last`, compacted `level` times."""

    first: int
    last: int
    level: int

    def __str__(self) -> str:
        return "batches_{}_{}_{}".format(*self)


class BatchLog:
    """A table that accepts batches with increasing IDs and compacts old ones into larger segments.

    Once a level has `fan_in` segments, they are compacted into one segment at the next level. After
    n batches, a read opens about log n segments and each row has been rewritten about log n times.

    Superseded segments are retained until the next compaction so that in-flight reads can finish.
    They are then deleted if this instance wrote them; `superseded` lists any left by earlier runs.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType | str, fan_in: int = 8
    ) -> None:
        self._folder = Folder(spark, path)
        self._schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._fan_in = fan_in

    def last_batch(self) -> int | None:
        """Return the latest batch ID, or None if there are no batches."""
        return max((segment.last for segment in self._segments()), default=None)

    def append(self, df: DataFrame, batch: int) -> bool:
        """Append a batch. Return False, without evaluating `df`, if it is already committed."""
        segments = self._segments()
        if any(segment.first <= batch <= segment.last for segment in segments):
            return False
        if segments and batch < (last_batch := segments[-1].last):
            raise ValueError(
                f"batch {batch} is older than batch {last_batch}, which is merged"
            )
        segments.append(Segment(batch, batch, 0))
        self._folder.write_dataset(str(segments[-1]), self._stored(df))
        self._merge_latest(segments)
        return True

    def read(self) -> DataFrame:
        """Read the current rows."""
        return self._combine(self._segments(), is_all=True)

    def superseded(self) -> list[str]:
        """Return the subfolders that have been compacted into a larger segment."""
        active_names = set(map(str, self._segments()))
        return [
            name
            for name in self._folder.finished_datasets()
            if name not in active_names
        ]

    def _merge_latest(self, segments: list[Segment]) -> None:
        for level in count():
            higher_level_ends = (
                i + 1 for i, segment in enumerate(segments) if segment.level > level
            )
            to_compact = segments[max(higher_level_ends, default=0) :]
            if len(to_compact) < self._fan_in:
                return
            if level == 0:
                for name in self.superseded():
                    self._folder.discard(name)
            compacted = Segment(to_compact[0].first, to_compact[-1].last, level + 1)
            self._folder.write_dataset(
                str(compacted), self._combine(to_compact, is_all=to_compact == segments)
            )
            segments[-len(to_compact) :] = [compacted]

    def _segments(self) -> list[Segment]:
        names = self._folder.finished_datasets()
        active = []
        committed = (Segment(*map(int, name.split("_")[1:])) for name in names)
        for segment in sorted(committed, key=lambda seg: (seg.first, -seg.level)):
            if not active or segment.first > active[-1].last:
                active.append(segment)
        return active

    def _stored(self, df: DataFrame) -> DataFrame:
        return df.select(*map(column_named, self._schema.names))

    def _combine(self, segments: Sequence[Segment], is_all: bool) -> DataFrame:
        """Read consecutive segments as one DataFrame; `is_all` means no segment precedes them."""
        if not segments:
            return empty_table(self._folder.spark, self._schema)
        paths = (f"{self._folder.path}/{segment}" for segment in segments)
        return self._folder.spark.read.schema(self._schema).parquet(*paths)


class KeyedTable(BatchLog):
    """An upsert table. Batches hold only changed rows, and reads return the latest row per key."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        schema: StructType | str,
        fan_in: int = 8,
    ) -> None:
        super().__init__(spark, path, schema, fan_in)
        self._keys = list(keys)
        self._schema = StructType([*self._schema.fields]).add(DELETED_COLUMN, "boolean")

    def merge(self, changes_df: DataFrame, batch: int) -> bool:
        """Upsert a batch of one row per key via `append`; `deleted` = true marks a tombstone."""
        if DELETED_COLUMN not in changes_df.columns:
            changes_df = changes_df.withColumn(DELETED_COLUMN, F.lit(False))
        return self.append(changes_df, batch)

    def read(self, matching: DataFrame | None = None) -> DataFrame:
        """Read the current rows, optionally semi-joined to `matching` on the key columns it has."""
        return self._combine(self._segments(), is_all=True, matching=matching).drop(
            DELETED_COLUMN
        )

    def _combine(
        self,
        segments: Sequence[Segment],
        is_all: bool,
        matching: DataFrame | None = None,
    ) -> DataFrame:
        df = super()._combine(segments, is_all)
        if len(segments) > 1:
            batch_id = F.regexp_extract(
                "_metadata.file_path", r"_(-?\d+)_\d+/[^/]+$", 1
            )
            df = df.withColumn("_batch", batch_id.cast("long"))
        if matching is not None:
            df = skew_safe_join(df, matching.distinct(), matching.columns, "left_semi")
        if len(segments) > 1:
            value_cols = [
                column_named(name)
                for name in self._schema.names
                if name not in self._keys
            ]
            latest_row = F.max_by(F.struct(value_cols), "_batch").alias("row")
            df = self._stored(
                df.groupBy(*self._keys).agg(latest_row).select(*self._keys, "row.*")
            )
        return df.where(f"NOT {DELETED_COLUMN}") if is_all else df


def empty_table(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Return an empty DataFrame that the optimizer recognizes as an empty relation."""
    return spark.createDataFrame([], schema).limit(0)
