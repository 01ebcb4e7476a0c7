"""Token counts that follow edits: only the touched part of a text is encoded again."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import regex
import tiktoken
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starfold.llm.storage import in_slices
from starfold.llm.tokens import SPLIT_PATTERN, encoding_of

PRE_TOKEN = regex.compile(SPLIT_PATTERN)
REMEMBERED_WORDS = 200_000


class PreTokenCounter:
    """Splits text into pre-tokens and counts their tokens, remembering frequent ones."""

    def __init__(self, encoding: tiktoken.Encoding):
        self.encoding, self.known = encoding, {}

    def leaves(self, text: str) -> np.ndarray:
        """Two rows: characters and tokens of each pre-token."""
        words, known = PRE_TOKEN.findall(text), self.known
        if len(known) > REMEMBERED_WORDS:
            known.clear()
        for word in set(words).difference(known):
            known[word] = len(self.encoding.encode_ordinary(word))
        return np.array([[len(w) for w in words], [known[w] for w in words]], "<u4").reshape(2, -1)


def packed_leaves(leaves: np.ndarray) -> bytes:
    """Leaves in the narrowest type that holds them: its width in bytes, then all character counts, then all
    token counts."""
    width = next(w for w in (1, 2, 4) if int(leaves.max(initial=0)) < 1 << 8 * w)
    return bytes([width]) + leaves.astype(f"<u{width}").tobytes()


def unpacked_leaves(packed: bytes) -> np.ndarray:
    return np.frombuffer(packed, f"<u{packed[0]}", offset=1).reshape(2, -1)


class CountTree:
    """Segment tree over a text's pre-tokens with sums of characters and tokens.

    A leaf holds one pre-token, or after edits a run of them; ends of leaves are always ends of
    pre-tokens. The shape stays as built: what replaces some leaves goes into their places, the
    last of which takes any surplus.
    """

    def __init__(self, leaves: np.ndarray):
        leaves = leaves if leaves.shape[1] else np.zeros((2, 1), "<u4")
        self.count = leaves.shape[1]
        self.size = 1 << (self.count - 1).bit_length()
        self.sums = np.zeros((2, 2 * self.size), np.int64)
        self.sums[:, self.size:self.size + self.count] = leaves
        width = self.size
        while width > 1:
            below = self.sums[:, width:2 * width]
            width //= 2
            self.sums[:, width:2 * width] = below[:, ::2] + below[:, 1::2]

    @property
    def tokens(self) -> int:
        return int(self.sums[1, 1])

    def leaves(self) -> np.ndarray:
        return self.sums[:, self.size:self.size + self.count].astype("<u4")

    def find(self, place: int) -> tuple[int, int]:
        """Leaf that holds the character at ``place``, and the leaf's first character."""
        node, start = 1, 0
        while node < self.size:
            node *= 2
            if place >= start + self.sums[0, node]:
                start += int(self.sums[0, node])
                node += 1
        return min(node - self.size, self.count - 1), start

    def replace(self, first: int, last: int, leaves: np.ndarray) -> None:
        """Put new leaves into the places ``first`` to ``last`` and mend the sums above them."""
        room = last - first + 1
        placed = np.zeros((2, room), np.int64)
        fitting = min(room, leaves.shape[1])
        placed[:, :fitting] = leaves[:, :fitting]
        placed[:, -1] += leaves[:, fitting:].sum(axis=1, dtype=np.int64)
        low, high = first + self.size, last + self.size
        self.sums[:, low:high + 1] = placed
        while low > 1:
            low, high = low // 2, high // 2
            self.sums[:, low:high + 1] = (self.sums[:, 2 * low:2 * high + 2:2]
                                          + self.sums[:, 2 * low + 1:2 * high + 2:2])


def apply_edit(tree: CountTree, counter: PreTokenCounter, text: str, start: int, stop: int,
               insert: str) -> tuple[str, int]:
    """Replace ``text[start:stop]`` and update the tree; returns the new text and the number of
    characters encoded again.

    The re-encoded region grows from the edit by whole leaves until it is bounded on both sides
    by untouched text where a visible character meets a space or line feed: there every split
    ends, whatever surrounds it.
    """
    start = min(max(start, 0), len(text))
    stop = min(max(stop, start), len(text))

    def safe(place: int) -> bool:
        return not text[place - 1].isspace() and text[place] in " \n"

    first, low = tree.find(max(start - 1, 0))
    while low > 0 and not (low < start and safe(low)):
        first -= 1
        low -= int(tree.sums[0, tree.size + first])
    last, high = tree.find(min(stop, len(text) - 1))
    high += int(tree.sums[0, tree.size + last])
    while high < len(text) and not (high > stop and safe(high)):
        last += 1
        high += int(tree.sums[0, tree.size + last])
    if high == len(text):
        last = tree.count - 1
    if low == 0:
        first = 0
    region = text[low:start] + insert + text[stop:high]
    tree.replace(first, last, counter.leaves(region))
    return text[:low] + region + text[high:], len(region)


def count_trees(ranks: Broadcast, text: Column) -> Column:
    """Binary column with the leaves of a text's tree, as ``packed_leaves`` writes them. The sums above them follow
    from these."""
    @F.pandas_udf("binary")
    def build(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counter = PreTokenCounter(encoding_of(ranks.value))
        for texts in in_slices(batches):
            yield pd.Series([packed_leaves(counter.leaves(text or "")) for text in texts], dtype=object)

    return build(text)


def recount_edited(docs: DataFrame, ranks: Broadcast, id_col: str = "doc_id", text_col: str = "text",
                   tree_col: str | None = "tree", edits_col: str = "edits", with_texts: bool = True) -> DataFrame:
    """Apply each document's edits and return its new token count.

    ``tree_col`` comes from ``count_trees`` or from an earlier result; where it is null, or no column is
    named, the tree is built first. ``edits_col`` is an array
    of structs (start, stop, insert), applied in order, each to the text the one before left;
    places outside the text are moved to its ends. A null array, edit or start changes nothing; a
    null stop or insert removes or inserts nothing.

    Returns per row: id, ``tokens_before``, ``tokens_after``, ``chars_encoded`` (how much text was
    encoded again) and, unless ``with_texts`` is false, the new ``text`` and ``tree``. A null text counts
    as empty.
    """
    columns = ["id", "tokens_before", "tokens_after", "chars_encoded", *(["text", "tree"] if with_texts else [])]

    def recount(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counter = PreTokenCounter(encoding_of(ranks.value))
        for batch in in_slices(batches):
            rows = []
            for doc, text, leaves, edits in zip(batch["id"], batch["text"], batch["tree"], batch["edits"]):
                text, encoded = text or "", 0
                tree = CountTree(counter.leaves(text) if leaves is None else unpacked_leaves(leaves))
                before = tree.tokens
                for edit in edits if edits is not None else ():
                    text, chars = apply_edit(tree, counter, text, edit["start"], edit["stop"], edit["insert"])
                    encoded += chars
                changed = (text, packed_leaves(tree.leaves())) if with_texts else ()
                rows.append((doc, before, tree.tokens, encoded, *changed))
            yield pd.DataFrame(rows, columns=columns)

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"),
                       (F.col(tree_col) if tree_col else F.lit(None).cast("binary")).alias("tree"),
                       F.transform(F.filter(edits_col, lambda e: e.start.isNotNull()), lambda e: F.struct(
                           e.start.alias("start"), F.coalesce(e.stop, e.start).alias("stop"),
                           F.coalesce(e.insert, F.lit("")).alias("insert"))).alias("edits"))
    return rows.mapInPandas(recount, f"id {rows.schema['id'].dataType.simpleString()}, tokens_before long, "
                                     "tokens_after long, chars_encoded long"
                                     + (", text string, tree binary" if with_texts else "")
                            ).withColumnRenamed("id", id_col)
