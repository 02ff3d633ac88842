"""Tables that grow by one folder per micro-batch.

A batch writes only its own rows, so its cost does not grow with the table. Folders are named
``<first batch>-<last batch>-<tag>`` and count once Spark has written their ``_SUCCESS`` marker. A
replayed batch whose folder is complete is skipped, and one that was cut short is written again under
another tag. :meth:`BatchLog.merge` writes what readers make of many batches as one folder, which then
stands for all of them. Nothing is overwritten or deleted.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from featurewright.workspace import complete_folders


class BatchLog:
    """The rows of all batches of one stream."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")

    def _folders(self) -> dict[int, str]:
        """The folders that make up the table, by the last batch that each one covers."""
        found = sorted((int(n.split("-")[0]), int(n.split("-")[1]), n) for n in complete_folders(self.spark, self.path))
        merged = max((last for first, last, _ in found if first < last), default=-1)
        chosen: dict[int, str] = {}
        for first, last, name in found:
            if last > merged or (last == merged and first < last):
                chosen.setdefault(last, name)
        return chosen

    def has(self, batch_id: int) -> bool:
        folders = self._folders()
        return batch_id in folders or batch_id < min(folders, default=0)

    def _write(self, df: DataFrame, first: int, last: int) -> None:
        df.write.parquet(f"{self.path}/{first:012d}-{last:012d}-{uuid.uuid4().hex[:8]}")

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Write the rows of a batch, unless they are there."""
        if not self.has(batch_id):
            self._write(df, batch_id, batch_id)

    def read(self) -> DataFrame | None:
        """The rows of all batches, or None before the first one."""
        folders = self._folders()
        return self.spark.read.parquet(*[f"{self.path}/{n}" for n in folders.values()]) if folders else None

    def merge(self, combine: Callable[[DataFrame], DataFrame], after: int = 50) -> None:
        """Once the table has more than ``after`` folders, write ``combine`` of its rows as a single one."""
        folders = self._folders()
        if len(folders) > after:
            self._write(combine(self.read()), 0, max(folders))
