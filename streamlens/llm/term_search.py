"""Rank all documents for many search texts at once.

Search texts share words, and often whole passages.  Their common sets of terms are found first, so a
document's score for such a set is worked out once and then added into every search text above it.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from dataclasses import dataclass, field
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from streamlens.llm.storage import stored

ITEM_BYTES = 1_000_000  # search texts of about this size are ranked in one pass over the documents
CELLS = 5_000_000  # scores of terms in documents that are held at once
# ASCII signs but letters and digits separate terms; capital letters of ASCII are lowered
SIGNS = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))


def terms(text: str | None) -> list[bytes]:
    """A text's terms in UTF-8, in order."""
    return (text or "").encode().translate(SIGNS).split()


@dataclass
class SharingPlan:
    """How the scores of search texts are put together from shared parts.

    An atom is a term with the number of times that a search text repeats it.  `sets` are atoms that
    the same search texts hold; `sums` are pairs of earlier parts, sets first; `items` lists the
    parts of each search text.
    """

    atoms: list[tuple[bytes, int]] = field(default_factory=list)
    sets: list[list[int]] = field(default_factory=list)
    sums: list[tuple[int, int]] = field(default_factory=list)
    items: list[list[int]] = field(default_factory=list)

    def scores(self, of_atoms: np.ndarray) -> np.ndarray:
        """Scores by search text and document, from those by atom and document."""
        parts = np.empty((len(self.sets) + len(self.sums), of_atoms.shape[1]), dtype=np.int64)
        for at, own in enumerate(self.sets):
            of_atoms[own].sum(axis=0, out=parts[at])
        for at, (a, b) in enumerate(self.sums, len(self.sets)):
            np.add(parts[a], parts[b], out=parts[at])
        return np.array([parts[own].sum(axis=0) for own in self.items]).reshape(len(self.items), of_atoms.shape[1])


def plan_sharing(items: list[list[bytes]]) -> SharingPlan:
    """Find the sets of terms that search texts share, and the sums of sets that several need.

    Atoms held by the same search texts form a set.  Each search text lists its sets from the most to
    the least common; neighbours that more than one list has become a sum, over and over until no
    list shares a pair with another.
    """
    plan = SharingPlan()
    holders = defaultdict(list)
    for at, words in enumerate(items):
        for atom in Counter(words).items():
            holders[atom].append(at)
    together = defaultdict(list)
    for atom, held_by in holders.items():
        together[tuple(held_by)].append(len(plan.atoms))
        plan.atoms.append(atom)
    plan.items = [[] for _ in items]
    for held_by, atoms in sorted(together.items(), key=lambda s: (-len(s[0]), s)):
        for at in held_by:
            plan.items[at].append(len(plan.sets))
        plan.sets.append(atoms)
    while True:
        common = Counter(pair for parts in plan.items for pair in zip(parts, parts[1:]))
        made = {}
        for parts in plan.items:
            at = 0
            while at < len(parts) - 1:
                pair = parts[at], parts[at + 1]
                after = common[parts[at + 1], parts[at + 2]] if at + 2 < len(parts) else 0
                if common[pair] > 1 and common[pair] >= after:
                    if pair not in made:
                        made[pair] = len(plan.sets) + len(plan.sums)
                        plan.sums.append(pair)
                    parts[at:at + 2] = [made[pair]]
                at += 1
        if not made:
            return plan


def _matched(wanted: dict[bytes, int]):
    """Each document's number of terms and how often it holds the wanted ones."""

    def rows(batches):
        for batch in batches:
            sizes, places, times = [], [], []
            for text in batch.column(1).to_pylist():
                words = terms(text)
                place, n = np.unique(np.fromiter(map(wanted.get, words, repeat(-1)), np.int32, len(words)), return_counts=True)
                own = place >= 0
                sizes.append(len(words))
                places.append(place[own].tobytes())
                times.append(n[own].astype(np.int64).tobytes())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes, pa.int64()), pa.array(places, pa.binary()), pa.array(times, pa.binary())],
                                             names=["doc", "n", "places", "times"])

    return rows


def _holders(size: int):
    """How many documents of a task hold each wanted term."""

    def rows(batches):
        held = np.zeros(size, dtype=np.int64)
        for batch in batches:
            held += np.bincount(np.frombuffer(b"".join(batch.column(0).to_pylist()), np.int32), minlength=size)
        place = np.flatnonzero(held)
        yield pa.RecordBatch.from_arrays([pa.array(place), pa.array(held[place])], names=["place", "df"])

    return rows


class Best:
    """The k documents with the highest scores of each search text, as far as a task has seen."""

    def __init__(self, items: int, k: int):
        self.k, self.least, self.rows, self.new = k, np.ones(items, dtype=np.int64), np.empty((3, 0), np.int64), []

    def add(self, docs: np.ndarray, scores: np.ndarray) -> None:
        item, at = np.nonzero(scores >= self.least[:, None])
        self.new.append(np.array([item, docs[at], scores[item, at]]))
        if sum(n.shape[1] for n in self.new) > 100_000:
            self.settle()

    def settle(self) -> np.ndarray:
        rows = np.hstack([self.rows, *self.new])
        rows = rows[:, np.lexsort((rows[1], -rows[2], rows[0]))]
        place = np.arange(rows.shape[1]) - np.searchsorted(rows[0], rows[0])
        last = place == self.k - 1
        self.least[rows[0, last]] = rows[2, last]
        self.rows, self.new = rows[:, place < self.k], []
        return self.rows


def _ranked(plan: SharingPlan, ids: pa.Array, wanted: dict[bytes, int], weights: np.ndarray, docs: int, words: int, k: int):
    """The k best documents of a task for each search text; `ids` names the search texts."""
    term, repeats = np.array([wanted[t] for t, _ in plan.atoms]), np.array([[n] for _, n in plan.atoms])
    size = max(1, CELLS // len(term))

    def rows(batches):
        best = Best(len(plan.items), k)
        for whole in batches:
            for at in range(0, len(whole), size):
                batch = whole.slice(at, size)
                doc, n = batch.column(0).to_numpy(), batch.column(1).to_numpy()
                places = batch.column(2).to_pylist()
                place, tf = np.frombuffer(b"".join(places), np.int32), np.frombuffer(b"".join(batch.column(3).to_pylist()), np.int64)
                of = np.repeat(np.arange(len(doc)), [len(p) // 4 for p in places])
                length = 25 + 75 * n * docs // max(words, 1)  # in hundredths, 100 for a document of average length
                scores = np.zeros((len(weights), len(doc)), dtype=np.int64)
                scores[place, of] = weights[place] * (1_000_000_000 * tf // (1000 * tf + 8 * length[of]))
                best.add(doc, plan.scores(scores[term] * repeats))
        item, doc, score = best.settle()
        yield pa.RecordBatch.from_arrays([ids.take(pa.array(item)), pa.array(doc), pa.array(score)], names=["item", "doc", "score"])

    return rows


def _in_parts(items: DataFrame):
    """Search texts in lists of bounded size, each with the ids it stands for."""
    part, size = {}, 0
    for row in items.toLocalIterator():
        part.setdefault(row["id"], []).extend(terms(row["text"]))
        size += len(row["text"] or "")
        if size > ITEM_BYTES:
            last = part.popitem()  # more rows of this id may follow
            if part:
                yield part
            part, size = dict([last]), 0
    if part:
        yield part


def rank_documents(docs: DataFrame, items: DataFrame, doc_id: str, doc_text: str, item_id: str, item_text: str, k: int) -> DataFrame:
    """The k best documents for each search text: (item_id, rank, doc_id, score), all scores above 0.

    A term is a run of letters and digits of ASCII and of any other signs beyond it; capital letters
    of ASCII are lowered.  Terms that few documents hold weigh more, repeats in a document count ever
    less, and less in a long document; a search text's repeated terms count each time.  Scores are
    whole numbers and the same on every run; equal ones go by the smaller document id.

    Null and empty texts have no terms and get no rows.  Different texts of one item id are searched
    as one, repeated rows once.  Documents without an id count in the statistics but are not ranked.
    Search texts are taken about ITEM_BYTES at a time, each time with one pass over the documents.
    """
    named = docs.select(F.col(doc_id).cast("long").alias("doc"), F.col(doc_text).alias("text"))
    asked = items.select(F.col(item_id).alias("id"), F.col(item_text).alias("text")).where("id is not null").distinct().orderBy("id", "text")
    kind = asked.schema["id"].dataType
    found = docs.sparkSession.createDataFrame([], T.StructType([T.StructField("item", kind)]).add("doc", "long").add("score", "long"))
    for part in _in_parts(asked):
        plan = plan_sharing(list(part.values()))
        wanted = {t: n for n, t in enumerate(dict.fromkeys(t for t, _ in plan.atoms))}
        if not wanted:
            continue
        matched = stored(named.mapInArrow(_matched(wanted), "doc long, n long, places binary, times binary"), "matches")
        n_docs, n_words = matched.where("n > 0").agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
        weights = np.zeros(len(wanted), dtype=np.int64)
        held = matched.select("places").mapInArrow(_holders(len(wanted)), "place long, df long").groupBy("place").agg(F.sum("df"))
        for place, df in held.collect():  # one row for each term searched for
            weights[place] = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1)))
        rank = _ranked(plan, pa.array(list(part), to_arrow_type(kind)), wanted, weights, n_docs, n_words, k)
        found = found.union(matched.where("doc is not null and length(places) > 0").mapInArrow(rank, found.schema))
    best = Window.partitionBy("item").orderBy(F.desc("score"), "doc")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select(F.col("item").alias(item_id), "rank", F.col("doc").alias(doc_id), "score"))
