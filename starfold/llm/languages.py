"""Language identification with error-correcting output codes over byte n-grams."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNDETERMINED = "und"
LETTER = r"\p{L}"
GRAM_SLOTS = 1 << 15
# Odds of a long text are summed over so many n-grams at a time, which bounds the memory.
SLICE = 1 << 16

# Bytes of ASCII text that are not letters count as spaces.
LETTERS = np.where((np.arange(256) > 127) | np.isin(np.arange(256), np.frombuffer(
    b"abcdefghijklmnopqrstuvwxyz'", np.uint8)), np.arange(256), 32).astype(np.uint32)


def gram_slots(text: str | None) -> np.ndarray:
    """Slot of every three-byte window of the lower-cased text."""
    body = LETTERS[np.frombuffer(f" {(text or '').lower()} ".encode("utf-8", "replace"), np.uint8)]
    codes = (body[:-2] << 16) | (body[1:-1] << 8) | body[2:]
    codes = codes[codes != 0x202020]
    return (codes * np.uint32(2654435761)) >> np.uint32(32 - GRAM_SLOTS.bit_length() + 1)


def codewords(classes: int, seed: int = 11) -> np.ndarray:
    """One row of +1/-1 bits per class.

    Up to six classes get every distinct split in two; more get the best of many random codes
    by smallest distance between two rows.
    """
    if classes <= 6:
        splits = [bits for bits in product((1, -1), repeat=classes) if bits[0] == 1 and -1 in bits]
        return np.array(splits, np.int8).reshape(-1, classes).T
    draw, length = np.random.default_rng(seed), int(np.ceil(10 * np.log2(classes)))

    def distance(code: np.ndarray) -> int:
        agreement = code.astype(np.int32) @ code.T
        np.fill_diagonal(agreement, -length)
        split = abs(code.sum(axis=0, dtype=np.int32)).max() < classes
        return (length - agreement.max()) // 2 if split else -1

    return max((draw.choice(np.array([1, -1], np.int8), (classes, length)) for _ in range(200)), key=distance)


@dataclass
class LanguageModel:
    """Log odds per n-gram slot and bit, the code, and how well each bit tells each language."""

    languages: list[str]
    code: np.ndarray
    odds: np.ndarray
    trust: np.ndarray

    def losses(self, text: str | None) -> np.ndarray:
        """Loss of each language's codeword: logistic loss per bit, weighted by trust.

        Overlapping n-grams are far from independent, so their summed odds are cut to a third.
        """
        slots = gram_slots(text)
        margins = sum(self.odds[slots[at:at + SLICE]].sum(axis=0, dtype=np.float64) for at in range(0, max(1, len(slots)), SLICE)) / 3
        return (self.trust * np.logaddexp(0, -self.code * margins)).sum(axis=1)

    def predict(self, text: str | None) -> tuple[str, float]:
        """Nearest language and how far the second is behind: 0 is a tie, 1 is certain."""
        if len(self.languages) < 2:
            return (self.languages[0], 1.0) if self.languages else (UNDETERMINED, 0.0)
        losses = self.losses(text)
        best, second = np.argsort(losses, kind="stable")[:2]
        return self.languages[best], float(1 - losses[best] / losses[second]) if losses[second] else 0.0


def fit_languages(labelled: DataFrame, sample_per_language: int = 4000, id_col: str = "doc_id",
                  text_col: str = "text", lang_col: str = "lang") -> LanguageModel:
    """Train one naive Bayes classifier per bit of the code.

    Learns from about ``sample_per_language`` rows of each language, chosen by a hash of the id,
    or all rows of rarer languages. Rows without text or language are ignored. Only counts per
    language and slot reach the driver.
    """
    known = labelled.where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull())
    counts = {r[0]: r[1] for r in known.groupBy(lang_col).count().collect()}
    languages = sorted(counts)
    if len(languages) < 2:
        nothing = np.zeros((len(languages), 0))
        return LanguageModel(languages, nothing, np.zeros((GRAM_SLOTS, 0)), nothing)
    code = codewords(len(languages))
    share = F.create_map(*[F.lit(x) for lang in languages for x in (lang, sample_per_language / counts[lang])])
    draw = F.pmod(F.xxhash64(F.lit("languages"), id_col), F.lit(1 << 30)) / (1 << 30)

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for lang, texts in frame.groupby("lang")["text"]:
                seen = np.zeros(GRAM_SLOTS, np.int64)
                for text in texts:
                    seen += np.bincount(gram_slots(text), minlength=GRAM_SLOTS)
                slots = np.flatnonzero(seen)
                yield pd.DataFrame({"lang": lang, "slot": slots, "n": seen[slots]})

    sample = known.where(draw < share[F.col(lang_col)]).select(F.col(lang_col).alias("lang"),
                                                               F.col(text_col).alias("text"))
    grams = (sample.mapInPandas(count, "lang string, slot long, n long").groupBy("lang", "slot").agg(F.sum("n").alias("n"))
             .toPandas())
    seen = np.zeros((len(languages), GRAM_SLOTS))
    seen[pd.Index(languages).get_indexer(grams["lang"]), grams["slot"]] = grams["n"]

    rates = (seen + 0.5) / (seen + 0.5).sum(axis=1, keepdims=True)
    sides = [((code == sign).T / (code == sign).sum(axis=0)[:, None]) @ rates for sign in (1, -1)]
    odds = np.log(sides[0] / sides[1]).T
    trust = np.maximum(code * (rates @ odds), 1e-6)
    return LanguageModel(languages, code, odds.astype(np.float32), trust / trust.sum(axis=1, keepdims=True))


def language_of(model: LanguageModel, text: Column) -> Column:
    """Struct (lang, score) for a text column; ``und`` with score 0 for texts without a letter."""
    @F.pandas_udf("lang string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([model.predict(t) for t in texts], columns=["lang", "score"])

    nothing = F.struct(F.lit(UNDETERMINED).alias("lang"), F.lit(0.0).alias("score"))
    return F.when(text.rlike(LETTER), predict(text)).otherwise(nothing)


def identify_languages(docs: DataFrame, model: LanguageModel, ambiguous_below: float = 0.2, id_col: str = "doc_id",
                       text_col: str = "text") -> DataFrame:
    """Predict each document's language from its whole text.

    Returns id, ``lang_pred``, ``score`` (0 to 1) and ``ambiguous``: true where the second
    language is close behind or the text has no letter. A null text is ``und``. One row comes
    back per input row, repeated ones included.
    """
    found = docs.select(F.col(id_col).alias("id"), language_of(model, F.col(text_col)).alias("found"))
    return found.select(F.col("id").alias(id_col), F.col("found.lang").alias("lang_pred"), "found.score",
                        (F.col("found.score") < ambiguous_below).alias("ambiguous"))
