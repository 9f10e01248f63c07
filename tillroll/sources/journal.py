"""Parquet tables that are updated together in atomic steps.

A step writes only its new or changed rows to a new folder under ``<table>/step=<n>``, then appends a commit record
that lists the folders of every table. Readers use the latest commit record, so an interrupted step is invisible and
can safely be retried. Concurrent writers are not supported.

When a table's latest ``COMPACTION_FAN_IN`` folders share a tier, they are compacted into one folder of the next tier.
Read and write amplification are therefore logarithmic in the number of steps. The first folder, which holds any
historical data, is never compacted.
"""

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillroll.settings import get_positive_int_conf
from tillroll.sources.records import RecordLog
from tillroll.sources.tables import OutputFolder, create_table_writer
from tillroll.workspace import PARQUET_WRITE_OPTIONS

COMPACTION_FAN_IN = 6
KEY_BUCKETS_SETTING = "spark.tillroll.keyParts"
KEY_BUCKETS = 32


class Journal:
    """The committed tables in an output folder, plus this instance's uncommitted writes."""

    def __init__(self, folder: OutputFolder) -> None:
        self.folder = folder
        self._log = RecordLog(folder.spark, folder.path("_steps"))
        last_commit = self._log.latest() or {"step": -1, "batch_id": -1, "tables": {}}
        self.step: int = last_commit["step"] + 1
        self.batch_id: int = last_commit["batch_id"]
        self._tables: dict[str, dict] = last_commit["tables"]
        self._key_parts: int = last_commit.get("key_parts", KEY_BUCKETS)
        if not self.has_steps:
            self._key_parts = get_positive_int_conf(
                folder.spark, KEY_BUCKETS_SETTING, KEY_BUCKETS
            )

    @property
    def has_steps(self) -> bool:
        """Whether any step has been committed."""
        return self.step > 0

    def __contains__(self, table: str) -> bool:
        return table in self._tables

    def part_of(self, *keys: str) -> Column:
        """Return a row's hash bucket. The first step fixes the bucket count from ``spark.tillroll.keyParts``."""
        return F.pmod(F.xxhash64(*keys), F.lit(self._key_parts)).alias("part")

    def read(self, table: str) -> DataFrame:
        """Read the current rows of a table. Filtering on its partition column enables partition pruning."""
        if table not in self:
            raise ValueError(
                f"{self.folder.root} has no table {table}: nothing has arrived, or it is another job's"
            )
        return self._read_folders(table, self._folders_of(table))

    def read_opening(self, table: str) -> DataFrame:
        """Read the initial snapshot of a table that is only appended or upserted to."""
        return self._read_folders(table, self._folders_of(table)[:1])

    def append(
        self,
        table: str,
        df: DataFrame,
        partition_by: str | None = None,
        arranged: bool = False,
    ) -> DataFrame:
        """Append rows to a table and return the written rows. See ``create_table_writer`` for ``arranged``."""
        return self._write(
            table,
            df,
            self._folders_of(table),
            partition_by=partition_by,
            arranged=arranged,
        )

    def replace(self, table: str, df: DataFrame) -> DataFrame:
        """Overwrite a table and return the written rows."""
        return self._write(table, df, [])

    def upsert(
        self,
        table: str,
        df: DataFrame,
        keys: Sequence[str],
        partition_by: str | None = None,
    ) -> DataFrame:
        """Upsert rows by ``keys``, which must include the partition column if there is one."""
        return self._write(table, df, self._folders_of(table), keys, partition_by)

    def commit(self, batch_id: int | None = None) -> None:
        """Commit the step, recording ``batch_id`` so that replays can be skipped, then compact tables as needed."""
        self.batch_id = self.batch_id if batch_id is None else batch_id
        record = {
            "step": self.step,
            "batch_id": self.batch_id,
            "key_parts": self._key_parts,
            "tables": self._tables,
        }
        self._log.add(record)
        self.step += 1
        if [table for table in self._tables if self._merge_newest(table)]:
            self.commit()

    def _merge_newest(self, table: str) -> bool:
        metadata = self._tables[table]
        retained = metadata["folders"][:-COMPACTION_FAN_IN]
        to_compact = metadata["folders"][-COMPACTION_FAN_IN:]
        if not retained or to_compact[0]["tier"] > to_compact[-1]["tier"]:
            return False
        df = self._read_folders(table, to_compact)
        self._write(
            table,
            df,
            retained,
            metadata["keys"],
            metadata["partition_by"],
            to_compact[-1]["tier"] + 1,
        )
        return True

    def _folders_of(self, table: str) -> list[dict]:
        return self._tables[table]["folders"] if table in self else []

    def _write(
        self,
        table: str,
        df: DataFrame,
        retained_folders: list[dict],
        keys: Sequence[str] = (),
        partition_by: str | None = None,
        tier: int = 0,
        arranged: bool = False,
    ) -> DataFrame:
        if any(folder["step"] == self.step for folder in self._folders_of(table)):
            raise ValueError(f"table {table} was already written in this step")
        new_folder = {"step": self.step, "attempt": uuid.uuid4().hex[:8], "tier": tier}
        create_table_writer(df, partition_by, arranged).options(
            **PARQUET_WRITE_OPTIONS
        ).parquet(self._path(table, new_folder))
        metadata = {
            "schema": df.schema.jsonValue(),
            "keys": list(keys),
            "partition_by": partition_by,
        }
        self._tables[table] = {**metadata, "folders": [*retained_folders, new_folder]}
        return self._read_folders(table, [new_folder])

    def _read_folders(self, table: str, folders: list[dict]) -> DataFrame:
        metadata = self._tables[table]
        schema = (
            StructType.fromJson(metadata["schema"])
            .add("step", "integer")
            .add("attempt", "string")
        )
        reader = self.folder.spark.read.schema(schema).option(
            "basePath", self.folder.path(table)
        )
        df = reader.parquet(*(self._path(table, folder) for folder in folders))
        if metadata["keys"] and len(folders) > 1:
            version_rank = F.row_number().over(
                Window.partitionBy(*metadata["keys"]).orderBy(F.desc("step"))
            )
            df = df.withColumn("_age", version_rank).filter(F.col("_age") == 1)
        return df.drop("step", "attempt", "_age")

    def _path(self, table: str, folder: dict) -> str:
        return self.folder.path(
            f"{table}/step={folder['step']}/attempt={folder['attempt']}"
        )
