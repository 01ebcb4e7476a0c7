"""Byte-level BPE token ids of whole texts, and back to bytes."""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import tiktoken
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starfold.llm.storage import in_slices

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Between a visible character and a following space or line feed the split pattern always
# ends a match, whatever surrounds them, so a text may be cut there.
SAFE_CUT = re.compile(r"(?<=[^\s])(?=[ \n])")
PIECE_CHARS = 1 << 16


def share_ranks(spark: SparkSession, rank_file: str) -> Broadcast:
    """Read a rank file (one base64 token and its rank per line, below 1 MB for 50,000 tokens)
    on the driver and send it to the executors, which need not hold the file."""
    with open(rank_file, "rb") as lines:
        return spark.sparkContext.broadcast(lines.read())


@lru_cache(maxsize=2)
def encoding_of(ranks: bytes) -> tiktoken.Encoding:
    pairs = (line.split() for line in ranks.splitlines() if line)
    return tiktoken.Encoding("shared-ranks", pat_str=SPLIT_PATTERN, special_tokens={},
                             mergeable_ranks={base64.b64decode(token): int(rank) for token, rank in pairs})


def pieces(text: str, size: int = PIECE_CHARS) -> Iterator[str]:
    """Cut a long text at safe boundaries into pieces of about ``size`` characters."""
    start = 0
    while len(text) - start > size:
        cut = SAFE_CUT.search(text, start + size)
        if cut is None:
            break
        yield text[start:cut.start()]
        start = cut.start()
    yield text[start:]


def encode_text(encoding: tiktoken.Encoding, text: str | None) -> np.ndarray:
    """Token ids of one text as little-endian unsigned 32-bit integers."""
    return np.concatenate([np.array(encoding.encode_ordinary(piece), "<u4") for piece in pieces(text or "")])


def token_ids(ranks: Broadcast, text: Column) -> Column:
    """Binary column of a text's ids, four bytes each, little-endian; empty for a null text."""
    @F.pandas_udf("binary")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoding = encoding_of(ranks.value)
        for texts in in_slices(batches):
            yield pd.Series([encode_text(encoding, text).tobytes() for text in texts], dtype=object)

    return encode(text)


def token_bytes(ranks: Broadcast, ids: Column) -> Column:
    """Binary column of the bytes that the ids stand for; they need not be valid UTF-8."""
    @F.pandas_udf("binary")
    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoding = encoding_of(ranks.value)
        for rows in in_slices(batches):
            yield pd.Series([encoding.decode_bytes(np.frombuffer(row or b"", "<u4").tolist()) for row in rows],
                            dtype=object)

    return decode(ids)


def encode_documents(docs: DataFrame, ranks: Broadcast, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row (id, n_tokens, token_ids) per document, over its whole text.

    No special tokens are recognised or added. Null and empty texts have no tokens; repeated
    rows are encoded each; other columns are ignored.
    """
    return (docs.select(F.col(id_col), token_ids(ranks, F.col(text_col)).alias("token_ids"))
            .select(id_col, (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"), "token_ids"))
