"""Pack documents, in their order, into training sequences with little padding and few bad cuts.

Cuts are chosen by dynamic programming.  Between documents a cut is free, at the end of a sentence
it costs a little, elsewhere more; every sequence costs its length.  The cheapest way to each cut is
the cheapest among those at most one sequence earlier, which a monotone queue holds at its front, so
the work is linear in the number of possible cuts.
"""

from __future__ import annotations

import re
from collections import deque

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamlens.llm.encoding import in_pieces, word_encoder

SENTENCE_CUT, INNER_CUT = 1 / 512, 1 / 64  # prices, as padding of this share of a sequence
INNER_STEP = 1 / 64  # where no sentence ends, a cut is possible after this share of a sequence
BLOCK = 1 << 20  # tokens planned at once; what follows the last full sequences goes to the next block


def plan_cuts(places: np.ndarray, prices: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """The cheapest sequences of at most `window` tokens from 0 to each place.

    `places` ascend from 0 in steps of at most `window`.  Returns for each place the cost, without
    the padding behind it, and the place where its last sequence begins.
    """
    cost, back = [0] * len(places), [0] * len(places)
    at, price, queue = places.tolist(), prices.tolist(), deque([0])
    for j in range(1, len(at)):
        while at[queue[0]] < at[j] - window:
            queue.popleft()
        i = back[j] = queue[0]
        new = cost[j] = cost[i] + window + price[j]
        while queue and cost[queue[-1]] >= new:
            queue.pop()
        queue.append(j)
    return np.array(cost), np.array(back)


def tail_sizes(tokens: int, window: int) -> list[int]:
    """Lengths of the last sequences: powers of two need no padding, unless padding costs less than the cuts."""
    powers = [1 << k for k in range(tokens.bit_length() - 1, -1, -1) if tokens >> k & 1]
    return [tokens] if window - tokens <= INNER_CUT * window * (len(powers) - 1) else powers


def cut_points(ids: np.ndarray, doc_ends: np.ndarray, sentence_ids: np.ndarray, window: int, last: bool) -> list[int]:
    """Where the sequences of a block of tokens end; only the last block is used up to its end."""
    n = len(ids)
    price = np.full(n + 1, INNER_CUT * window)
    price[1:][np.isin(ids, sentence_ids)] = SENTENCE_CUT * window
    price[doc_ends] = 0
    possible = price < INNER_CUT * window
    possible[::max(int(INNER_STEP * window), 1)] = True
    places = np.flatnonzero(possible)
    cost, back = plan_cuts(places, price[places], window)
    ends = np.flatnonzero(places > n - window)
    wasted = cost[ends] - places[ends]
    if last:
        rest = n - places[ends]
        wasted = wasted + [0 if r == 0 else min(window - r, INNER_CUT * window * (int(r).bit_count() - 1)) for r in rest.tolist()]
    k = int(ends[len(ends) - 1 - wasted[::-1].argmin()])
    cuts = []
    while k:
        cuts.append(int(places[k]))
        k = int(back[k])
    cuts.reverse()
    if last and (at := cuts[-1] if cuts else 0) < n:
        cuts += (at + np.cumsum(tail_sizes(n - at, window))).tolist()
    return cuts


class Packer:
    """Takes encoded documents in order and gives their pieces, sequence by sequence."""

    def __init__(self, window: int, sentence_ids: np.ndarray, first_sequence: int):
        self.window, self.sentence_ids, self.sequence = window, sentence_ids, first_sequence
        self.docs, self.ids, self.size = [], [], 0  # docs: id, tokens in all, tokens packed before

    def add(self, doc, ids: np.ndarray):
        self.docs.append((doc, len(ids), 0))
        self.ids.append(ids)
        self.size += len(ids)
        if self.size >= max(BLOCK, 4 * self.window):
            yield from self.pack(False)

    def pack(self, last: bool):
        """Pieces as (doc, start, tokens of the document, sequence, offset, ids)."""
        if not self.size:
            return
        ids = np.concatenate(self.ids)
        ends = np.cumsum([total - done for _, total, done in self.docs])
        cuts = cut_points(ids, ends, self.sentence_ids, self.window, last)
        begin, k = 0, 0
        for cut in cuts:
            offset = 0
            while begin < cut:
                doc, total, done = self.docs[k]
                to = min(cut, int(ends[k]))
                yield doc, total - (int(ends[k]) - begin), total, self.sequence, offset, ids[begin:to].tobytes()
                offset += to - begin
                begin = to
                k += to == ends[k]
            self.sequence += 1
        left = self.docs[k:]
        if left:
            doc, total, _ = left[0]
            left[0] = (doc, total, total - (int(ends[k]) - begin))
        self.docs, self.ids, self.size = left, [ids[begin:]], len(ids) - begin


def sentence_ends(tokenizer: str) -> np.ndarray:
    """Ids of the tokens that end a sentence."""
    vocabulary = word_encoder(tokenizer).whole.get_vocab()
    return np.array(sorted(i for token, i in vocabulary.items() if re.fullmatch(r"[.!?]+(</w>)?", token)), dtype=np.int64)


def pack(docs: DataFrame, id: str, text: str, tokenizer: str, window: int, end_id: int) -> DataFrame:
    """Pieces of documents in sequences: (id, start, doc_tokens, sequence_id, offset, ids).

    Every text is encoded whole, null as an empty one, and closed by `end_id`.  Documents follow each
    other by id; `start` is where a piece begins in its document, `offset` where it lies in its
    sequence, `ids` its tokens (32-bit, little-endian).  Each token lies in exactly one piece.
    Sequences hold up to `window` tokens; those of one task end in sequences whose lengths are
    powers of two.  Repeated rows are packed each; an empty table gives an empty one.
    """

    def packed(batches):
        encoder, end = word_encoder(tokenizer), np.array([end_id], "<u4").tobytes()
        packer = Packer(window, sentence_ends(tokenizer), TaskContext.get().partitionId() << 32)
        names = [id, "start", "doc_tokens", "sequence_id", "offset", "ids"]
        batch_of = lambda rows: pa.RecordBatch.from_arrays([pa.array(c, kinds.get(n)) for c, n in zip(zip(*rows), names)], names=names)
        kinds = {"ids": pa.binary()}
        for batch in batches:
            kinds[id] = batch.schema.field(0).type
            docs = iter(batch.column(0).to_pylist())
            for texts in in_pieces(batch.column(1).to_pylist()):
                rows = [r for coded, doc in zip(encoder.encode(texts), docs) for r in packer.add(doc, np.frombuffer(coded + end, "<u4"))]
                if rows:
                    yield batch_of(rows)
        if rows := list(packer.pack(True)):
            yield batch_of(rows)

    kind = docs.schema[id].dataType.simpleString()
    return (docs.select(id, text).repartitionByRange(F.col(id)).sortWithinPartitions(id, text)
            .mapInArrow(packed, f"`{id}` {kind}, start long, doc_tokens long, sequence_id long, offset long, ids binary"))
