"""Choose documents that read like a target text by importance resampling.

Two generative models over hashed n-grams are fitted: one to documents known to be good, one to the
whole raw corpus.  The ratio of the probabilities they give a document is its importance weight.
Gumbel noise on the logarithm of the weights, and keeping the k highest, draws k documents without
replacement in proportion to their weights.
"""

from __future__ import annotations

import math
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamlens.llm.storage import stored

SLOTS = 1 << 14  # single forms and pairs of forms are each hashed to so many numbers
PRIOR = 5  # occurrences by which each slot's ratio is drawn towards one
COUNTED = 100  # n-grams that a longer text counts as, since neighbours depend on each other
REMEMBERED = 100_000
RUNS = re.compile(r"([^\W\d_]+)|\d+")


def _run(found: re.Match) -> str:
    letters = found[1]
    return "0" if not letters else "a" if letters[0].islower() else "A" if len(letters) > 1 and letters.isupper() else "Aa"


class WordForms(dict):
    """The hashes of a word's form and of the word.  A form keeps signs, and how runs of letters and digits are written."""

    def __missing__(self, word: str) -> int:
        if len(self) > REMEMBERED:
            self.clear()
        found = self[word] = zlib.crc32(RUNS.sub(_run, word).encode()) << 32 | zlib.crc32(word.encode())
        return found


FORMS = WordForms()


def features(text: str | None, kinds: int = 2) -> np.ndarray:
    """Slots of the n-grams of a text's word forms; a word like the one before it has a form of its own.

    Forms, unlike words, are shared by all topics and languages, so a target of some hundred
    documents is enough to judge texts that have no word in common with it.  With 4 `kinds`, words and
    pairs of words are added, which tell texts apart by what they are about.
    """
    words = (text or "").split()
    both = np.fromiter(map(FORMS.__getitem__, words), dtype=np.uint64, count=len(words))
    form, word = both >> np.uint64(32), both & np.uint64(0xFFFFFFFF)
    form[1:][word[1:] == word[:-1]] = 1
    grams = [form, _pairs(form)] if kinds == 2 else [form, _pairs(form), word, _pairs(word)]
    return np.concatenate([g % SLOTS + k * SLOTS for k, g in enumerate(grams)]).astype(np.int64)


def _pairs(hashes: np.ndarray) -> np.ndarray:
    """A hash of each word and the one before it."""
    return (hashes[1:] * np.uint64(0x9E3779B97F4A7C15) + hashes[:-1] * np.uint64(0xC2B2AE3D27D4EB4F)) >> np.uint64(40)


def _counted(kinds: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, kinds * SLOTS), dtype=np.int64)
        for batch in batches:
            for text, good in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                found = np.bincount(features(text, kinds), minlength=kinds * SLOTS) if text else 0
                counts[0] += found
                if good:
                    counts[1] += found
        model, slot = np.nonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(model), pa.array(slot), pa.array(counts[model, slot])], names=["model", "slot", "n"])

    return rows


def fit_importance(docs: DataFrame, text: str, good: Column, vocabulary: bool = False) -> np.ndarray:
    """Log ratio of target to raw probability for each slot, fitted to all of `docs`; `good` marks the target.

    With `vocabulary`, words count as well as their forms.  That takes a target large enough to hold
    the words of all texts that should be drawn.
    """
    kinds = 4 if vocabulary else 2
    counts = (docs.select(F.col(text), good).mapInArrow(_counted(kinds), "model long, slot long, n long")
              .groupBy("model", "slot").agg(F.sum("n").alias("n")).toPandas())  # at most two rows for each slot
    n = np.zeros((2, kinds, SLOTS))  # raw and target, by kind of n-gram
    n.reshape(2, -1)[counts.model, counts.slot] = counts.n
    expected = n[0] * (n[1].sum(axis=1) / np.maximum(n[0].sum(axis=1), 1))[:, None]
    return np.log((n[1] + PRIOR) / (expected + PRIOR)).ravel()


def importance(text: str | None, ratios: np.ndarray) -> float:
    found = features(text, len(ratios) // SLOTS)
    return float(ratios[found].sum()) * min(1, COUNTED / max(len(found), 1))


def log_weight(text: Column, ratios: np.ndarray) -> Column:
    """Logarithm of a text's importance weight; 0 for null and blank texts, of which nothing is known."""

    @F.pandas_udf("double")
    def weight(texts: pd.Series) -> pd.Series:
        return pd.Series([importance(t, ratios) for t in texts], dtype=float)

    return weight(text)


def kth_largest(values: DataFrame, column: str, k: int) -> float:
    """The k-th largest value of a column, by narrowing its range; neither sorts nor collects the rows."""
    low, high, above = *values.agg(F.min(column), F.max(column)).first(), 0
    while low is not None and low < high:
        step = (high - low) / 1000
        slot = F.least(F.floor((F.col(column) - low) / step), F.lit(999)) if step > 0 else F.lit(0)
        counts = {r[0]: r[1:] for r in values.where(F.col(column).between(low, high)).groupBy(slot.alias("slot"))
                  .agg(F.count("*"), F.min(column), F.max(column)).collect()}  # at most 1000 rows
        for at in sorted(counts, reverse=True):
            n, least, most = counts[at]
            if above + n >= k:
                low, high = least, most
                break
            above += n
        else:
            return low
        if len(counts) == 1 and step == 0:
            break
    return low if low is not None else -math.inf


def resample(docs: DataFrame, id: str, text: str, ratios: np.ndarray, good_share: float, seed: int, lost: float | None = None) -> DataFrame:
    """`docs` with `log_weight`, `good_chance` and whether the draw `kept` them.

    If `good_share` of the raw documents are like the target, a weight times that share is the chance
    that a document is one of them.  As many documents are drawn as have a chance of one half or
    more, with the chances as weights.  With `lost`, so many more are drawn that a document with a
    chance of one half is left out with that probability, and a better one more rarely, however much
    junk takes part.  The noise follows the id, so reruns agree and rows of equal id and text share
    their fate.  Null and blank texts have the chance `good_share`.
    """
    chance = F.least(F.lit(0.0), F.col("log_weight") + math.log(min(max(good_share, 1e-9), 1)))
    noise = -F.log(-F.log((F.pmod(F.xxhash64(F.lit(seed), F.col(id)), F.lit(1 << 40)) + 0.5) / float(1 << 40)))
    scored = stored(docs.withColumn("log_weight", log_weight(F.col(text), ratios)), "scored")
    drawn = scored.select((chance + noise).alias("key"), F.exp(chance).alias("chance"))
    if lost is None:
        k = drawn.where("chance >= 0.5").count()
    else:  # a key lies below the bound b with probability exp(-chance / e^b); here 1 / e^b is -2 ln(lost)
        k = math.ceil(drawn.agg(F.sum(1 - F.exp(F.col("chance") * 2 * math.log(lost)))).first()[0] or 0)
    bound = kth_largest(drawn, "key", k) if k else math.inf
    return scored.withColumn("good_chance", F.exp(chance)).withColumn("kept", chance + noise >= bound)
