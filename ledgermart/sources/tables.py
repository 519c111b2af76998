"""Readers for the raw Parquet tables in an export folder."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from ledgermart.sources import schemas


@dataclass(frozen=True)
class RawTables:
    """Reads `<folder>/<table>.parquet`, a file or a folder of files, with its declared schema."""

    spark: SparkSession
    folder: str

    def read(self, source: schemas.Source) -> DataFrame:
        """Read the raw rows of one of the three source logs."""
        return self._scan(source.table, source.schema)

    @property
    def transactions(self) -> DataFrame:
        """The change log of ledger entries."""
        return self.read(schemas.TRANSACTIONS)

    @property
    def users(self) -> DataFrame:
        """The change log of user profiles."""
        return self.read(schemas.USERS)

    @property
    def analytics(self) -> DataFrame:
        """The app's usage events."""
        return self.read(schemas.ANALYTICS)

    @property
    def change_logs(self) -> dict[str, DataFrame]:
        """The two change logs that contain JSON documents, keyed by table name."""
        return {
            source.table: self.read(source)
            for source in schemas.SOURCES
            if source.fields
        }

    @property
    def deliveries(self) -> DataFrame:
        """Subsequent CSV exports of the ledger's change log, one row per file."""
        return self._scan("export_files", schemas.DELIVERIES_SCHEMA)

    @property
    def field_specs(self) -> DataFrame:
        """The fields that analysts have asked to extract."""
        return self._scan("field_specs", schemas.FIELD_SPECS_SCHEMA)

    def _scan(self, table: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(f"{self.folder}/{table}.parquet")
