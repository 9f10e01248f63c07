"""Parquet I/O for a job's input tables and versioned outputs."""

import uuid
from collections.abc import Callable, Iterable, Sequence
from datetime import UTC, datetime

import pyarrow as pa
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillroll.concurrency import map_concurrently
from tillroll.sources.records import RecordLog
from tillroll.workspace import generate_unique_path


def table_path(data_dir: str, name: str) -> str:
    """Return the path of an input table, which may be a single file or a folder."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table without enforcing a schema."""
    return spark.read.parquet(table_path(data_dir, name))


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from small local data. Using Arrow avoids Python workers in downstream query plans."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, schema=to_arrow_schema(struct)), struct
    ).coalesce(1)


def create_table_writer(
    df: DataFrame, partition_by: str | None, arranged: bool = False
) -> DataFrameWriter:
    """Create a writer for ``df``. Partitioned writes are rebalanced to avoid small files and split skewed partitions.

    Set ``arranged`` to skip this shuffle when each task already holds only a few partition values.
    """
    if partition_by is None:
        return df.write
    return (df if arranged else df.hint("rebalance", partition_by)).write.partitionBy(
        partition_by
    )


class OutputFolder:
    """A job's versioned outputs, stored as ``<root>/<name>/<version>``.

    A metadata record points to the current version, so replacing an output never moves or deletes data, and an
    interrupted write leaves the previous version current. ``root`` defaults to a new path in the cluster's shared folder.
    """

    def __init__(self, spark: SparkSession, root: str | None = None) -> None:
        self.spark = spark
        self.root = (
            generate_unique_path(spark) if root is None else str(root).rstrip("/")
        )

    def path(self, name: str) -> str:
        """Return the path of the named subfolder."""
        return f"{self.root}/{name}"

    def replace(
        self, name: str, write_fn: Callable[[str], None], **metadata: str
    ) -> str:
        """Call ``write_fn`` with a new path, commit it as the output's current version, and return the path."""
        version_log = self._versions(name)
        version = f"{datetime.now(UTC):%Y%m%dT%H%M%SZ}-{uuid.uuid4().hex[:8]}"
        path = self.path(f"{name}/{version}")
        write_fn(path)
        version_log.add({"version": version, **metadata})
        return path

    def record(self, name: str) -> dict:
        """Return an output's current ``version`` and the metadata written with it."""
        if (record := self._versions(name).latest()) is None:
            raise ValueError(f"{self.root} has no output named {name}")
        return record

    def location(self, name: str) -> str:
        """Return the path of an output's current version."""
        return self.path(f"{name}/{self.record(name)['version']}")

    def write(
        self, name: str, df: DataFrame, partition_by: str | None = None, **metadata: str
    ) -> DataFrame:
        """Write a new version of a table and return the written rows."""
        path = self.replace(
            name, create_table_writer(df, partition_by).parquet, **metadata
        )
        return self.spark.read.schema(df.schema).parquet(path)

    def write_all(self, **tables: DataFrame) -> None:
        """Write several independent tables concurrently."""
        map_concurrently(
            self.spark, lambda name: self.write(name, tables[name]), tables
        )

    def read(self, name: str) -> DataFrame:
        """Read the current version of a table written by this or an earlier run."""
        return self.spark.read.parquet(self.location(name))

    def _versions(self, name: str) -> RecordLog:
        return RecordLog(self.spark, self.path(f"{name}/_current"))
