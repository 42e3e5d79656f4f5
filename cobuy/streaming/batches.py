"""Rows that a stream adds batch by batch, kept in few folders however many batches there are."""

from typing import Callable

from pyspark.sql import DataFrame, SparkSession

from cobuy.sources.workspace import folder_names, path_exists

# So many folders of one size are merged into one of the next size.
FAN = 8


class BatchStore:
    """The output of batches 0, 1, 2, ... of one stream, under one folder.

    Each batch has a folder of its own. Every ``FAN`` batches, their folders
    are merged into one, every ``FAN`` of those again, and so on, so a reader
    opens at most ``FAN - 1`` folders of each size. ``merge`` may shorten the
    merged rows, for example by adding up counts.

    Folder names follow from batch numbers alone. A replayed batch overwrites
    its folder and its merges with the same rows, and reads only the batches
    before it, whose folders are all still there: nothing is deleted, so a stop
    at any point does no harm. ``order_by`` sorts rows within files, so that
    filters on that column skip most of them.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str, merge: Callable[[DataFrame], DataFrame] = lambda rows: rows,
                 order_by: str | None = None):
        self.spark, self.path, self.schema, self.merge, self.order_by = spark, path, schema, merge, order_by

    def _folder(self, first: int, last: int) -> str:
        return f"{self.path}/{first}-{last}"

    def _save(self, rows: DataFrame, first: int, last: int) -> None:
        if self.order_by:
            rows = rows.hint("rebalance", self.order_by).sortWithinPartitions(self.order_by)
        else:
            rows = rows.hint("rebalance")
        rows.write.mode("overwrite").parquet(self._folder(first, last))

    def folders(self, batches: int, start: int = 0) -> list[str]:
        """The fewest folders that hold the batches from ``start`` up to, but not including, ``batches``."""
        found = []
        while start < batches:
            size = 1
            while start % (size * FAN) == 0 and start + size * FAN <= batches:
                size *= FAN
            found.append(self._folder(start, start + size - 1))
            start += size
        return found

    def _rows(self, folders: list[str]) -> DataFrame:
        if not folders:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*folders)

    def before(self, batch: int) -> DataFrame:
        """What all batches before ``batch`` added."""
        return self._rows(self.folders(batch))

    def only(self, batch: int) -> DataFrame:
        """What one batch added."""
        return self._rows([self._folder(batch, batch)])

    def add(self, rows: DataFrame, batch: int) -> None:
        """Keep the rows of a batch; a replay of the batch replaces them."""
        self._save(rows, batch, batch)
        size = FAN
        while (batch + 1) % size == 0:
            first = batch + 1 - size
            parts = [self._folder(start, start + size // FAN - 1) for start in range(first, batch + 1, size // FAN)]
            self._save(self.merge(self._rows(parts)), first, batch)
            size *= FAN

    def batches(self) -> int:
        """How many batches have been stored completely."""
        last = max((int(name.split("-")[0]) for name in folder_names(self.spark, self.path)
                    if len(set(name.split("-"))) == 1), default=-1)
        while last >= 0 and not all(path_exists(self.spark, f"{f}/_SUCCESS") for f in self.folders(last + 1)):
            last -= 1
        return last + 1

    def all(self) -> DataFrame:
        """What all completely stored batches added."""
        return self.before(self.batches())
