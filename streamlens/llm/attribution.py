"""Count the tokens of parts of a document without encoding any part on its own.

Parts encoded one by one give other tokens than the document they are read in.  Here each document
is encoded once, every token keeps its span of characters, and tokens are joined to the sections in
which they lie.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from streamlens.llm.encoding import in_pieces, word_encoder

RULES = ("first", "most", "share")


def section_ends(text: str, end: re.Pattern) -> np.ndarray:
    """Where sections end that each run to and with a match of `end`; the last runs to the end of the text."""
    ends = [m.end() for m in end.finditer(text) if m.end()]
    if not ends or ends[-1] < len(text):
        ends.append(len(text))
    return np.array(ends, dtype=np.int64)


def allocate(spans: np.ndarray, ends: np.ndarray, rule: str) -> np.ndarray:
    """Tokens of each section: an interval join of token spans (start, end) with adjoining sections.

    A token across a boundary goes to the section of its first character ("first"), to the one that
    holds most of it, the earlier on a tie ("most"), or to each by its share of characters ("share").
    """
    start, end = spans[:, 0].astype(np.int64), np.maximum(spans[:, 1], spans[:, 0] + 1).astype(np.int64)
    at = np.minimum(np.searchsorted(ends, start, "right"), len(ends) - 1)
    last = np.maximum(np.minimum(np.searchsorted(ends, end, "left"), len(ends) - 1), at)
    counts = np.bincount(at[(at == last) | (rule == "first")], minlength=len(ends)).astype(float)
    if rule != "first":
        begins = np.append(0, ends[:-1])
        for k in np.flatnonzero(at < last):
            over = slice(at[k], last[k] + 1)
            parts = np.minimum(ends[over], end[k]) - np.maximum(begins[over], start[k])
            if rule == "share":
                counts[over] += parts / parts.sum()
            else:
                counts[at[k] + parts.argmax()] += 1
    return counts


def section_tokens(docs: DataFrame, id: str, text: str, tokenizer: str, end: str = "\n", rule: str = "first") -> DataFrame:
    """Tokens of every section of every text: (id, section, start, end, n_tokens: double).

    Sections are numbered from 0 and end with a match of the pattern `end`; `start` and `end` count
    characters.  A null or empty text is one empty section.  Over a document, `n_tokens` adds up to
    the tokens of the whole text under each rule.
    """
    if rule not in RULES:
        raise ValueError(f"rule is one of {RULES}")
    pattern = re.compile(end)

    def counted(batches):
        encoder = word_encoder(tokenizer, spans=True)
        for batch in batches:
            at = 0
            for texts in in_pieces(batch.column(1).to_pylist()):
                ids = batch.column(0).slice(at, len(texts))
                at += len(texts)
                ends = [section_ends(t, pattern) for t in texts]
                counts = [allocate(np.frombuffer(s, "<u4").reshape(-1, 2), e, rule) for s, e in zip(encoder.encode(texts), ends)]
                n = [len(e) for e in ends]
                yield pa.RecordBatch.from_arrays(
                    [ids.take(pa.array(np.repeat(np.arange(len(n)), n))), pa.array(np.concatenate([np.arange(k) for k in n])),
                     pa.array(np.concatenate([np.append(0, e[:-1]) for e in ends])), pa.array(np.concatenate(ends)),
                     pa.array(np.concatenate(counts))], names=[id, "section", "start", "end", "n_tokens"])

    kind = docs.schema[id].dataType.simpleString()
    return docs.select(id, text).mapInArrow(counted, f"`{id}` {kind}, section long, start long, end long, n_tokens double")
