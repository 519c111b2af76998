"""File utilities for any file system that Spark can write to."""

from contextlib import closing
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

SUCCESS_MARKER = "_SUCCESS"


class Folder:
    """A folder on HDFS, an object store or the local disk. It need not exist yet."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._locate().getFileSystem(spark._jsc.hadoopConfiguration())
        self._made: set[str] = set()

    def exists(self) -> bool:
        """Return whether the folder exists."""
        return self._files.exists(self._locate())

    def has(self, name: str) -> bool:
        """Return whether the named file or subfolder exists."""
        return self._files.exists(self._locate(name))

    def size_of(self, name: str) -> int:
        """Return the size of a file or subfolder in bytes."""
        return self._files.getContentSummary(self._locate(name)).getLength()

    def names(self, pattern: str) -> list[str]:
        """Return the sorted relative paths of the files and folders matching a glob pattern."""
        matches = self._files.globStatus(self._locate(pattern)) or []
        depth = pattern.count("/") + 1
        return sorted(
            "/".join(match.getPath().toString().split("/")[-depth:])
            for match in matches
        )

    def finished_datasets(self) -> list[str]:
        """Return the names of the subfolders whose write has been committed."""
        return [name.partition("/")[0] for name in self.names(f"*/{SUCCESS_MARKER}")]

    def write_dataset(self, name: str, df: DataFrame, *partition_by: str) -> None:
        """Write a Parquet dataset to a subfolder, with a success marker once it is complete."""
        if not self.has(name):
            self._made.add(name)
        writer = df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        writer.mode("overwrite").partitionBy(*partition_by).parquet(
            f"{self.path}/{name}"
        )

    def discard(self, name: str) -> None:
        """Delete a dataset or a path within it, but only if this instance created the dataset."""
        if name.partition("/")[0] in self._made and ".." not in name:
            self._files.delete(self._locate(name), True)
            self._made.discard(name)

    def read_text(self, name: str) -> str:
        """Return the contents of a small text file."""
        stream = self._files.open(self._locate(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a small text file atomically by writing a temporary file and renaming it."""
        if self.has(name):
            raise FileExistsError(f"{self.path}/{name}")
        temp_path = self._locate(f"_draft-{uuid4().hex}")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if not self._files.rename(temp_path, self._locate(name)):
            raise OSError(f"could not create {self.path}/{name}")

    def _locate(self, name: str = ""):
        return self._hadoop_path(f"{self.path}/{name}")


class RunFolder(Folder):
    """A folder owned by a single run, and the only kind that allows unrestricted deletes.

    A retry of the same run can reopen it. Opening an existing folder that the run did not create
    raises FileExistsError.
    """

    def __init__(
        self, spark: SparkSession, parent: str, prefix: str, run_id: str
    ) -> None:
        super().__init__(
            spark, f"{parent}/{validate_name(prefix)}-{validate_name(run_id)}"
        )
        owner_marker = f"_made-by-{run_id}"
        if self.exists() and not self.has(owner_marker):
            raise FileExistsError(
                f"{self.path} exists and was not made by run {run_id}"
            )
        self._files.mkdirs(self._locate(owner_marker))

    def remove(self, name: str) -> None:
        """Delete a subfolder if it exists."""
        self._files.delete(self._locate(validate_name(name)), True)

    def remove_at_exit(self) -> None:
        """Delete the whole folder when the application exits."""
        self._files.deleteOnExit(self._locate())


def read_first_bytes(spark: SparkSession, uri: str, num_bytes: int) -> bytes:
    """Read up to `num_bytes` bytes from the start of a file."""
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(
        spark._jvm.java.net.URI(uri)
    )
    with closing(
        path.getFileSystem(spark._jsc.hadoopConfiguration()).open(path)
    ) as stream:
        return bytes(stream.readNBytes(num_bytes))


def validate_name(name: str) -> str:
    """Return `name` if it is safe as a path component and in a table name; raise otherwise."""
    if not (name.isascii() and name.replace("-", "").replace("_", "").isalnum()):
        raise ValueError(f"{name!r} may hold only letters, digits, '-' and '_'")
    return name


def new_run_id() -> str:
    """Generate a unique run ID."""
    return uuid4().hex[:16]
