"""An append-only log of small JSON records, such as commit metadata."""

import json
import uuid
from bisect import bisect_left

from pyspark.sql import SparkSession

from tillroll.sources.files import FileSystem


class RecordLog:
    """A folder of immutable JSON records, numbered from 0 and written atomically."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._files = FileSystem(spark, folder)
        self._folder = folder
        self._count = self._first_free_number()

    def latest(self) -> dict | None:
        """Return the latest record, or None if the log is empty."""
        return (
            json.loads(self._files.read(self._path(self._count - 1)))
            if self._count
            else None
        )

    def add(self, record: dict) -> None:
        """Append a record by renaming a temporary file. Fails if another writer has appended one in the meantime."""
        temp_path = f"{self._folder}/{uuid.uuid4().hex}.draft"
        self._files.create(temp_path, json.dumps(record).encode())
        self._files.move(temp_path, self._path(self._count))
        self._count += 1

    def _first_free_number(self) -> int:
        """Find the next index by binary search, since a long-running stream has too many records to list each time."""
        upper_bound = 0
        while self._files.exists(self._path(upper_bound)):
            upper_bound = 2 * upper_bound + 1
        return bisect_left(
            range(upper_bound),
            True,
            key=lambda index: not self._files.exists(self._path(index)),
        )

    def _path(self, index: int) -> str:
        return f"{self._folder}/{index:09d}.json"
