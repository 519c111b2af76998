"""Warehouse tables, backed by a relational database if one is configured, otherwise by a folder.

Both backends apply each load exactly once, even when a task or the whole load is retried.
"""

import os
from collections.abc import Callable, Mapping
from contextlib import closing
from dataclasses import dataclass, field
from typing import Protocol

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgermart.operators.shape import flatten_structs
from ledgermart.storage.files import new_run_id
from ledgermart.storage.tables import AppendTable
from ledgermart.storage.versions import VersionedTable
from ledgermart.storage.workspace import materialize, save_partitioned, new_scratch_path

LOADS_TABLE = "ledgermart_loads"
MAX_LOAD_ATTEMPTS = 3

_CREATE_LOADS_SQL = f"""CREATE TABLE {LOADS_TABLE} (
    target VARCHAR(255) NOT NULL, load_id VARCHAR(255) NOT NULL, PRIMARY KEY (target, load_id))"""


class WarehouseTable(Protocol):
    """A table that is created on its first load."""

    def append(self, df: DataFrame, load_id: str) -> None:
        """Append the rows, unless a load with this ID is already committed."""

    def read(self) -> DataFrame:
        """Read the rows from all loads."""


@dataclass(frozen=True)
class Connection:
    """JDBC connection settings.

    `jdbc_class` is needed only if the driver cannot be inferred from the URL. `sessions` limits
    the number of concurrent connections.
    """

    url: str
    user: str | None = None
    password: str | None = field(default=None, repr=False)
    jdbc_class: str | None = None
    sessions: int = 8
    rows_per_trip: int = 10_000

    @classmethod
    def from_environment(
        cls, environment: Mapping[str, str] = os.environ
    ) -> "Connection | None":
        """Load LEDGERMART_JDBC_URL, _USER, _PASSWORD, _CLASS and _SESSIONS, if the URL is set."""
        url = environment.get("LEDGERMART_JDBC_URL")
        if not url:
            return None
        return cls(
            url,
            environment.get("LEDGERMART_JDBC_USER"),
            environment.get("LEDGERMART_JDBC_PASSWORD"),
            environment.get("LEDGERMART_JDBC_CLASS"),
            int(environment.get("LEDGERMART_JDBC_SESSIONS", cls.sessions)),
        )

    @property
    def options(self) -> dict[str, str]:
        """The options for Spark's JDBC data source."""
        jdbc_options = {
            "url": self.url,
            "user": self.user,
            "password": self.password,
            "driver": self.jdbc_class,
            "numPartitions": str(self.sessions),
            "batchsize": str(self.rows_per_trip),
            "fetchsize": str(self.rows_per_trip),
        }
        return {
            name: value for name, value in jdbc_options.items() if value is not None
        }


@dataclass(frozen=True)
class RelationalTable:
    """A table in a relational database. Struct columns are flattened into dotted column names.

    Spark tasks commit independently, so a plain append can fail partway or insert duplicates when
    an executor is lost. Rows are therefore written to a staging table first. Once its row count
    is verified, a single transaction copies them and records the load in LOADS_TABLE.

    For a large table, set `split_by` to an integer column. Reads then run in parallel, partitioned
    by that column modulo the number of sessions.

    With `part_rows`, a load is split into chunks of roughly that many rows, each in its own
    transaction. An interrupted load leaves its committed chunks visible, and a retry skips them.
    """

    spark: SparkSession
    connection: Connection
    name: str
    split_by: str | None = None
    part_rows: int | None = None

    def append(self, df: DataFrame, load_id: str) -> None:
        """Append the rows, unless a load with this ID is already committed."""
        if self.part_rows is None:
            self._load(df, load_id, replace=False)
            return
        df = materialize(df)
        num_chunks = 1 + df.count() // self.part_rows
        chunked_df = df.select(
            "*", F.pmod(F.xxhash64("*"), F.lit(num_chunks)).alias("_part")
        )
        partitioned_df = save_partitioned(
            chunked_df.hint("rebalance", "_part"), "_part", new_scratch_path(self.spark)
        )
        for chunk_id in range(num_chunks):
            chunk_df = partitioned_df.where(F.col("_part") == chunk_id).drop("_part")
            self._load(
                chunk_df,
                f"{load_id}, part {chunk_id + 1} of {num_chunks}",
                replace=False,
            )

    def replace(self, df: DataFrame) -> DataFrame:
        """Overwrite the table in a single transaction and return a DataFrame that reads from it."""
        self._load(df, new_run_id(), replace=True)
        return self.read()

    def read(self) -> DataFrame:
        """Read the rows from all loads."""
        reader = self.spark.read
        options = self.connection.options
        if self.split_by is None:
            return reader.jdbc(self.connection.url, self.name, properties=options)
        num_partitions = self.connection.sessions
        partition_expr = (
            f"ABS(MOD(COALESCE({self._quoted([self.split_by])}, 0), {num_partitions}))"
        )
        predicates = [
            f"{partition_expr} = {partition}" for partition in range(num_partitions)
        ]
        return reader.jdbc(
            self.connection.url, self.name, predicates=predicates, properties=options
        )

    def _load(self, df: DataFrame, load_id: str, replace: bool) -> None:
        df = flatten_structs(df)
        self._create(self.name, lambda: self._write(df.limit(0), self.name))
        self._create(LOADS_TABLE, lambda: self._execute(_CREATE_LOADS_SQL))
        if self._has_load(load_id):
            return

        # Materialize the input so that retries do not recompute it.
        df = materialize(df)
        expected_count = df.count()
        if not any(
            self._try_load(df, expected_count, load_id, replace)
            for _ in range(MAX_LOAD_ATTEMPTS)
        ):
            raise RuntimeError(
                f"could not stage exactly {expected_count} rows for {self.name}"
            )

    def _create(self, table: str, create_table: Callable[[], None]) -> None:
        """Create a table if it does not exist, tolerating a concurrent load creating it first."""
        try:
            if not self._exists(table):
                create_table()
        except Py4JJavaError:
            if not self._exists(table):
                raise

    def _exists(self, table: str) -> bool:
        try:
            self.spark.read.jdbc(
                self.connection.url, table, properties=self.connection.options
            )
        except (Py4JJavaError, AnalysisException):
            return False
        return True

    def _has_load(self, load_id: str) -> bool:
        query = f"SELECT COUNT(*) FROM {LOADS_TABLE} WHERE target = ? AND load_id = ?"
        return self._number(query, self.name, load_id) > 0

    def _try_load(
        self, df: DataFrame, expected_count: int, load_id: str, replace: bool
    ) -> bool:
        """Stage the rows and publish if the count matches; a retried task can insert duplicates."""
        staging_table = f"ledgermart_staging_{new_run_id()}"
        self._write(df.limit(0), staging_table)
        try:
            self._write(df, staging_table)
            count_matches = (
                self._number(f"SELECT COUNT(*) FROM {staging_table}") == expected_count
            )
            if count_matches:
                self._publish(staging_table, df.columns, load_id, replace)
            return count_matches
        finally:
            self._execute(f"DROP TABLE {staging_table}")

    def _publish(
        self, staging_table: str, columns: list[str], load_id: str, replace: bool
    ) -> None:
        """Record the load and copy the staged rows to the target table in a single transaction.

        The load is recorded first, so a concurrent attempt blocks on its primary key and aborts.
        """
        column_list = self._quoted(columns)
        record_load_sql = f"INSERT INTO {LOADS_TABLE} VALUES (?, ?)"
        copy_sql = f"INSERT INTO {self.name} ({column_list}) SELECT {column_list} FROM {staging_table}"
        with closing(self._connect()) as conn:
            conn.setAutoCommit(False)
            try:
                try:
                    _prepare_statement(
                        conn, record_load_sql, self.name, load_id
                    ).executeUpdate()
                    if replace:
                        _prepare_statement(
                            conn, f"DELETE FROM {self.name}"
                        ).executeUpdate()
                    _prepare_statement(conn, copy_sql).executeUpdate()
                    conn.commit()
                finally:
                    conn.rollback()
            except Py4JJavaError:
                if not self._has_load(load_id):
                    raise

    def _quoted(self, columns: list[str]) -> str:
        with closing(self._connect()) as conn:
            quote = conn.getMetaData().getIdentifierQuoteString()
        return ", ".join(
            quote + name.replace(quote, quote * 2) + quote for name in columns
        )

    def _number(self, query: str, *params: str) -> int:
        with closing(self._connect()) as conn:
            result_set = _prepare_statement(conn, query, *params).executeQuery()
            result_set.next()
            return result_set.getLong(1)

    def _execute(self, sql: str) -> None:
        with closing(self._connect()) as conn:
            _prepare_statement(conn, sql).executeUpdate()

    def _connect(self):
        driver_manager = getattr(self.spark._jvm, "java.sql.DriverManager")
        config = self.connection
        return driver_manager.getConnection(config.url, config.user, config.password)

    def _write(self, df: DataFrame, table: str, **options: str) -> None:
        writer = df.write.format("jdbc").mode("append")
        writer.options(**self.connection.options, **options, dbtable=table).save()


def open_warehouse_table(
    spark: SparkSession,
    name: str,
    folder: str | None,
    split_by: str | None = None,
    part_rows: int | None = None,
) -> WarehouseTable:
    """Open table `name` in the database set in the environment, or else at `<folder>/<name>`."""
    if connection := Connection.from_environment():
        return RelationalTable(spark, connection, name, split_by, part_rows)
    if not folder:
        raise ValueError(
            "name a warehouse folder, or a database in LEDGERMART_JDBC_URL"
        )
    return AppendTable(spark, f"{folder}/{name}")


def open_replaceable_table(
    spark: SparkSession, name: str, folder: str, split_by: str
) -> RelationalTable | VersionedTable:
    """Like `open_warehouse_table`, but for a table that each load overwrites."""
    if connection := Connection.from_environment():
        return RelationalTable(spark, connection, name, split_by)
    return VersionedTable(spark, f"{folder}/{name}")


def _prepare_statement(conn, sql: str, *params: str):
    statement = conn.prepareStatement(sql)
    for position, param in enumerate(params, 1):
        statement.setString(position, param)
    return statement
