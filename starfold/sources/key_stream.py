"""A stream of the keys to ask a source for, in ascending order; its offset is the last key asked for."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition

# Keys that one task hands out.
KEYS_PER_TASK = 100_000


class KeyRange(InputPartition):
    def __init__(self, first: int, last: int):
        super().__init__((first, last))
        self.first, self.last = first, last


class KeyStreamReader(DataSourceStreamReader):
    """Keys up to ``newest``. Spark stores the offset with the stream's progress and goes on behind it after a restart."""

    def __init__(self, newest: int):
        self.newest = newest

    def initialOffset(self) -> dict:
        return {"key": 0}

    def latestOffset(self) -> dict:
        return {"key": self.newest}

    def partitions(self, start: dict, end: dict) -> list[KeyRange]:
        firsts = range(start["key"] + 1, end["key"] + 1, KEYS_PER_TASK)
        return [KeyRange(first, min(first + KEYS_PER_TASK - 1, end["key"])) for first in firsts]

    def read(self, partition: KeyRange) -> Iterator[pa.RecordBatch]:
        yield pa.record_batch({"key": pa.array(range(partition.first, partition.last + 1), pa.int64())})


class KeySource(DataSource):
    """Format ``source_keys`` with the option ``newest``, the highest key that the source serves."""

    @classmethod
    def name(cls) -> str:
        return "source_keys"

    def schema(self) -> str:
        return "key bigint"

    def streamReader(self, schema) -> KeyStreamReader:
        return KeyStreamReader(int(self.options["newest"]))
