"""MinHash signatures of word n-gram sets, and links between texts whose signatures look alike."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starfold.llm.storage import stored

# Of each minimum the lowest two bits are kept: 32 of them fill a 64-bit word.
BITS = 2
LANES = 64 // BITS
LOW_LANES = np.uint64(0x5555555555555555)

# A task compares at most two blocks of so many signatures.
BLOCK_SIGNATURES = 4096


def choose_bands(threshold: float, recall: float, rows: int = 8) -> int:
    """Bands of ``rows`` minima each, so that two texts at ``threshold`` share one with
    probability ``recall``."""
    return math.ceil(math.log(1 - recall) / math.log(1 - threshold ** rows))


def gram_hashes(text: str | None, n: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of a text's word n-grams.

    Words are separated by ASCII white space. A text of fewer words than ``n`` has one n-gram of
    all its words, an empty one has none.
    """
    words = (text or "").encode("utf-8", "replace").split()
    hashed = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    if len(words) < n:
        return np.array([xxhash.xxh3_64_intdigest(hashed.tobytes())], np.uint64) if words else hashed
    grams = np.zeros(len(words) - n + 1, np.uint64)
    for i in range(n):
        grams = (grams ^ hashed[i:len(hashed) - n + 1 + i]) * np.uint64(0x9E3779B97F4A7C15)
        grams ^= grams >> np.uint64(29)
    return np.unique(grams)


def set_key(shingles: np.ndarray) -> tuple[np.uint64, np.uint64]:
    """Two independent sums over a set of hashes; equal sets have equal sums."""
    second = (shingles ^ (shingles >> np.uint64(31))) * np.uint64(0xD6E8FEB86659FD93)
    return shingles.sum(dtype=np.uint64), (second ^ (second >> np.uint64(32))).sum(dtype=np.uint64)


class Signer:
    """Minima of shingle sets under seeded hash functions, as band keys and as packed low bits."""

    def __init__(self, bands: int, rows: int, seed: int = 23):
        draw = np.random.default_rng(seed)
        self.bands, self.hashes = bands, bands * rows
        self.flips = draw.integers(0, 1 << 32, self.hashes, np.uint32)
        self.factors = draw.integers(0, 1 << 31, self.hashes, np.uint32) * np.uint32(2) + np.uint32(1)
        self.mixers = draw.integers(0, 1 << 63, (bands, rows), np.uint64) * np.uint64(2) + np.uint64(1)

    def minima(self, shingles: np.ndarray) -> np.ndarray:
        lowest = np.full(self.hashes, np.iinfo(np.uint32).max, np.uint32)
        short = (shingles >> np.uint64(32)).astype(np.uint32)
        for start in range(0, len(short), 256):
            np.minimum(lowest, ((short[start:start + 256, None] ^ self.flips) * self.factors).min(axis=0), out=lowest)
        return lowest

    def band_keys(self, minima: np.ndarray) -> np.ndarray:
        mixed = (minima.reshape(self.bands, -1).astype(np.uint64) + np.uint64(1)) * self.mixers
        return np.bitwise_xor.reduce(mixed ^ (mixed >> np.uint64(29)), axis=1).view(np.int64)

    def packed(self, minima: np.ndarray) -> bytes:
        low = np.zeros(-(-self.hashes // LANES) * LANES, np.uint64)
        low[:self.hashes] = minima & np.uint32(2 ** BITS - 1)
        return np.bitwise_or.reduce(low.reshape(-1, LANES) << np.arange(0, 64, BITS, dtype=np.uint64), axis=1).tobytes()


def unpacked(signatures: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(signatures), np.uint64).reshape(len(signatures), -1)


def differing(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """In how many minima the kept bits of two packed signatures differ."""
    bits = a ^ b
    return np.bitwise_count((bits | (bits >> np.uint64(1))) & LOW_LANES).sum(axis=-1, dtype=np.int64)


def estimated_similarity(differences: np.ndarray, hashes: int) -> np.ndarray:
    """Jaccard similarity from the differing minima, corrected for bits that agree by chance."""
    chance = 0.5 ** BITS
    return (1 - np.asarray(differences) / hashes - chance) / (1 - chance)


def most_differences(threshold: float, hashes: int, deviations: float = 4.5) -> int:
    """Differing minima that a pair at ``threshold`` exceeds about three times in a million."""
    differ = (1 - threshold) * (1 - 0.5 ** BITS)
    return math.ceil(hashes * differ + deviations * math.sqrt(hashes * differ * (1 - differ)))


def sketch(texts: DataFrame, n: int, bands: int, rows: int) -> DataFrame:
    """Per row of (id, text): two sums that stand for the whole shingle set, its size, band keys
    and packed signature."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        signer = Signer(bands, rows)
        for batch in batches:
            for start in range(0, len(batch), 1000):
                part = batch.slice(start, 1000)
                sums, counts, keys, signatures = [], [], [], []
                for text in part.column("text"):
                    shingles = gram_hashes(text.as_py(), n)
                    sums.append(set_key(shingles))
                    counts.append(len(shingles))
                    minima = signer.minima(shingles)
                    keys.append(signer.band_keys(minima))
                    signatures.append(signer.packed(minima))
                both = np.array(sums, np.uint64).view(np.int64)
                yield pa.record_batch({
                    "id": part.column("id"), "n_shingles": np.array(counts, np.int64),
                    "set_a": both[:, 0].copy(), "set_b": both[:, 1].copy(),
                    "bands": pa.ListArray.from_arrays(np.arange(0, len(part) * bands + 1, bands, np.int32), np.concatenate(keys)),
                    "signature": pa.array(signatures, pa.binary())})

    return texts.mapInArrow(run, "id long, n_shingles long, set_a long, set_b long, bands array<long>, signature binary")


class Groups:
    """Groups of row numbers that only ever merge; ``root`` names each row's group."""

    def __init__(self, size: int):
        self.root = np.arange(size)

    def merge(self, a: np.ndarray, b: np.ndarray) -> None:
        root = self.root
        for x, y in zip(a.tolist(), b.tolist()):
            while root[x] != x:
                x = root[x]
            while root[y] != y:
                y = root[y]
            root[max(x, y)] = min(x, y)
        while len(a) and not np.array_equal(root, up := root[root]):
            self.root = root = up


def link_signatures(cells: np.ndarray, signatures: np.ndarray, most: int) -> np.ndarray:
    """Group rows of equal cell, which lie together, whose signatures are linked by small differences.

    Every row is compared with those after it in its cell unless both are in one group already.
    """
    groups, step, first = Groups(len(cells)), 1, np.arange(len(cells))
    while len(first := first[first < len(cells) - step]):
        first = first[cells[first] == cells[first + step]]
        apart = first[groups.root[first] != groups.root[first + step]]
        close = apart[differing(signatures[apart], signatures[apart + step]) <= most]
        groups.merge(close, close + step)
        step += 1
    return groups.root


def similar_signatures(distinct: DataFrame, most: int) -> DataFrame:
    """Links (a, b) between texts that share a band and whose signatures differ in ``most`` minima or fewer."""
    banded = distinct.select("id", F.explode("bands").alias("bucket"))
    shared = stored(banded.groupBy("bucket").count().where("count > 1")
                    .select("bucket", F.ceil(F.col("count") / BLOCK_SIGNATURES).alias("blocks")), "shared-buckets")
    cells = block_pairs(banded.join(shared, "bucket"), "bucket").select("id", "cell")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in whole_cells(batches):
            ids = rows.column("id").to_numpy()
            root = link_signatures(rows.column("cell").to_numpy(), unpacked(rows.column("signature").to_pylist()), most)
            linked = np.flatnonzero(root != np.arange(len(root)))
            yield pa.record_batch({"a": ids[linked], "b": ids[root[linked]]})

    signed = cells.join(distinct.select("id", "signature"), "id")
    return signed.repartition("cell").sortWithinPartitions("cell").mapInArrow(run, "a long, b long")


def block_pairs(rows: DataFrame, *keys: str) -> DataFrame:
    """Copy each row (``id``, ``blocks``, ``keys``) to the cells where its block meets the others.

    A single block is a cell by itself. Cells are told apart by a hash in ``cell``; cells that
    happened to share one would only cause needless comparisons.
    """
    placed = rows.withColumn("block", block_of("id", F.col("blocks")))
    others = F.filter(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1), lambda b: (b != F.col("block")) | (F.col("blocks") == 1))
    return (placed.withColumn("other", F.explode(others))
            .withColumn("cell", F.xxhash64(*keys, F.least("block", "other"), F.greatest("block", "other"))).drop("other"))


def block_of(id_col: str, blocks: Column) -> Column:
    return F.pmod(F.xxhash64(id_col), blocks)


def whole_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Regroup batches sorted by ``cell`` so that none ends within a cell."""
    rest: list[pa.RecordBatch] = []
    for batch in batches:
        cells = batch.column("cell").to_numpy()
        cut = int(np.searchsorted(cells == cells[-1], True)) if len(cells) else 0
        if cut or (rest and len(cells) and rest[-1].column("cell")[-1].as_py() != cells[0]):
            yield pa.Table.from_batches([*rest, batch.slice(0, cut)])
            rest = []
        rest.append(batch.slice(cut))
    if rest:
        yield pa.Table.from_batches(rest)
