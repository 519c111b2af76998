"""Base classes for streaming tables: sources, checkpointing and micro-batch handling."""

from abc import ABC, abstractmethod
from collections.abc import Mapping
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ledgermart.session import default_settings
from ledgermart.sources.schemas import Source
from ledgermart.storage.tables import KeyedTable

# State store defaults, applied only where the session has not set its own value.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class StreamedTable(ABC):
    """A table stored in `folder` and the streaming query that maintains it.

    Spark replays the last batch on restart. Writes are keyed by batch ID and skipped if already
    committed, so a restart neither loses nor duplicates data.

    `inputs` maps the name of each input stream to its declared schema.
    """

    inputs: ClassVar[Mapping[str, str]]
    output_mode = "append"

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    @abstractmethod
    def prepare(self, *streams: DataFrame) -> DataFrame:
        """Apply the streaming transformations, given one stream for each entry in `inputs`."""

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch of prepared rows to the stored tables."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the current contents of the table."""

    def arriving(
        self, name: str, folder: str, max_files_per_trigger: int | None = None
    ) -> DataFrame:
        """Read the named input as a stream of the Parquet files that land in `folder`."""
        reader = self.spark.readStream.schema(self.inputs[name])
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        return reader.parquet(folder)

    def start(self, *streams: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query, or resume it from its checkpoint.

        If `every` is a trigger interval such as '1 minute', the query runs indefinitely. Otherwise
        it processes all available data and stops.
        """
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = (
            self.prepare(*streams)
            .writeStream.outputMode(self.output_mode)
            .trigger(**trigger)
        )
        writer = writer.option("checkpointLocation", f"{self.folder}/checkpoint")
        with default_settings(self.spark, STATE_SETTINGS):
            return writer.foreachBatch(self.store).start()

    def catch_up(self, *streams: DataFrame) -> DataFrame:
        """Process all available data, stop, and return the table."""
        self.start(*streams).awaitTermination()
        return self.read()


class AggregatedTable(StreamedTable):
    """The output table of a stateful stream. Each micro-batch upserts the rows it changed.

    Previous state is looked up by key in the state store; a batch never scans the stored table.
    """

    output_mode = "update"
    keys: tuple[str, ...]
    schema: str

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self._table = KeyedTable(spark, f"{folder}/rows", self.keys, self.schema)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        if not self._table.merge(batch_df, batch_id):
            drain_batch(batch_df)

    def read(self) -> DataFrame:
        return self._table.read()


def get_source_schemas(*sources: Source) -> dict[str, str]:
    """Map each source's name to its schema, for use as a table's `inputs`."""
    return {source.name: source.schema for source in sources}


def drain_batch(batch_df: DataFrame) -> None:
    """Write a skipped batch to the noop sink, as Spark commits its state only if it is evaluated."""
    batch_df.write.format("noop").mode("append").save()
