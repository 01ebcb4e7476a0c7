"""Packing token ids into rows of fixed length by best-fit decreasing."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class OpenRows:
    """Rows by free capacity, with a segment tree that finds the tightest fit."""

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.open = [0] * (2 * self.leaves)
        self.rows: list[list[int]] = [[] for _ in range(capacity + 1)]

    def add(self, free: int, row: int) -> None:
        self.rows[free].append(row)
        self._count(free, 1)

    def take(self, need: int) -> tuple[int, int] | None:
        """Remove and return (free, row) of the fullest row that still has room for ``need``."""
        node = need + self.leaves
        while not self.open[node]:
            while node & 1:
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node + (not self.open[2 * node])
        free = node - self.leaves
        self._count(free, -1)
        return free, self.rows[free].pop()

    def _count(self, free: int, change: int) -> None:
        node = free + self.leaves
        while node:
            self.open[node] += change
            node >>= 1


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> list[list[int]]:
    """Distribute segments over rows: longest first, each into the row it fills best."""
    open_rows, rows = OpenRows(capacity), []
    for i in np.argsort(-lengths, kind="stable").tolist():
        free, row = open_rows.take(int(lengths[i])) or (capacity, len(rows))
        if row == len(rows):
            rows.append([])
        rows[row].append(i)
        open_rows.add(free - int(lengths[i]), row)
    return rows


def pack_tokens(encoded: DataFrame, length: int = 2048, pad_id: int = 0, group_tokens: int = 1 << 22,
                id_col: str = "doc_id") -> DataFrame:
    """Pack documents (id, token_ids as little-endian 32-bit binary) into rows of ``length`` ids.

    Documents longer than ``length`` are cut into full segments and a rest, so no token is lost.
    Each output row is one line of the packed matrix:

    - ``ids``: ``length`` little-endian 32-bit ids, padded with ``pad_id``;
    - ``cu_seqlens``: cumulative segment lengths, from 0 to the number of real ids;
    - ``position_resets``: offsets at which positions start again from 0 (padding included);
    - ``doc_ids`` and ``doc_offsets``: each segment's document and first token in it.

    Every task packs its documents in groups of about ``group_tokens`` tokens; nothing shuffles.
    Documents without tokens appear in no row. Repeated rows are packed each, and documents
    without an id have a null in ``doc_ids``.
    """
    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        segments: list[tuple[int | None, int, np.ndarray]] = []
        held = 0
        for batch in batches:
            for doc, named, raw in zip(batch["id"], batch["named"], batch["token_ids"]):
                doc = doc if named else None
                ids = np.frombuffer(raw or b"", "<u4")
                for start in range(0, len(ids), length):
                    segments.append((doc, start, ids[start:start + length]))
                held += len(ids)
                if held >= group_tokens:
                    yield _matrix(segments, length, pad_id)
                    segments, held = [], 0
        if segments:
            yield _matrix(segments, length, pad_id)

    # A null among whole numbers would turn all of them into floats in pandas.
    filler = F.lit("0").cast(encoded.schema[id_col].dataType)
    rows = encoded.select(F.coalesce(id_col, filler).alias("id"), F.col(id_col).isNotNull().alias("named"), "token_ids")
    return rows.mapInPandas(pack, "ids binary, cu_seqlens array<int>, position_resets array<int>, "
                                  f"doc_ids array<{rows.schema['id'].dataType.simpleString()}>, "
                                  "doc_offsets array<long>")


def _matrix(segments: list[tuple[int | None, int, np.ndarray]], length: int, pad_id: int) -> pd.DataFrame:
    lines = []
    for row in best_fit_decreasing(np.array([len(s[2]) for s in segments]), length):
        ends = np.cumsum([0] + [len(segments[i][2]) for i in row])
        ids = np.full(length, pad_id, "<u4")
        ids[:ends[-1]] = np.concatenate([segments[i][2] for i in row])
        resets = ends if ends[-1] < length else ends[:-1]
        lines.append((ids.tobytes(), ends.tolist(), resets.tolist(), [segments[i][0] for i in row],
                      [segments[i][1] for i in row]))
    return pd.DataFrame(lines, columns=["ids", "cu_seqlens", "position_resets", "doc_ids", "doc_offsets"])
