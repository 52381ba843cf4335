"""Utilities for paths and intermediate data on shared cluster storage."""

import tempfile
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"


@dataclass(frozen=True)
class StoragePath:
    """A file or directory on any Hadoop-compatible file system."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> "StoragePath":
        return StoragePath(self.spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        """Return whether this path exists."""
        fs, path = self._resolve()
        return fs.exists(path)

    def names(self) -> list[str]:
        """Return the sorted entry names of a directory, or an empty list if it does not exist."""
        fs, path = self._resolve()
        return (
            sorted(entry.getPath().getName() for entry in fs.listStatus(path))
            if fs.exists(path)
            else []
        )

    def size(self) -> int:
        """Return the size in bytes of a file, or of all files under a directory."""
        fs, path = self._resolve()
        return fs.getContentSummary(path).getLength()

    def read_text(self) -> str:
        """Read the contents of a small text file."""
        fs, path = self._resolve()
        stream = fs.open(path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Create or overwrite a small text file."""
        fs, path = self._resolve()
        stream = fs.create(path)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def delete(self) -> None:
        """Recursively delete this path. Only call this on paths created by the current run."""
        fs, path = self._resolve()
        fs.delete(path, True)

    def delete_on_exit(self) -> None:
        """Like `delete`, but deferred until the application exits."""
        fs, path = self._resolve()
        fs.deleteOnExit(path)

    def _resolve(self):
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory for intermediate data, which all executors can access and which survives executor loss."""
    sc = spark.sparkContext
    shared_dir = spark.conf.get(CHECKPOINT_DIR_CONF, None) or sc.getCheckpointDir()
    if shared_dir is None:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_CONF} to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="rackledger-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory, for intermediate tables and jobs run without a target."""
    return f"{get_shared_dir(spark).rstrip('/')}/rackledger/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint `df` to the shared directory to avoid recomputation on reuse or executor loss."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def store_table(df: DataFrame, prefix: str) -> DataFrame:
    """Like `materialize`, but write Parquet to enable column pruning and give the optimizer accurate size statistics."""
    path = new_scratch_path(df.sparkSession, prefix)
    df.write.parquet(path)
    StoragePath(df.sparkSession, path).delete_on_exit()
    return df.sparkSession.read.schema(df.schema).parquet(path)


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a placeholder for a table not yet written. The optimizer knows it is empty and eliminates joins with it."""
    null_exprs = [
        f"CAST(NULL AS {field.dataType.simpleString()}) AS `{field.name}`"
        for field in schema
    ]
    return spark.range(0).selectExpr(*null_exprs).limit(0)
