"""Fingerprint documents and edited versions of them that end like the next document."""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from streamlens.llm.spans import PrefixHashes, code_points, fingerprint, likeness
from streamlens.llm.storage import stored

COLUMNS = ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next", "kept_chars"]
SCHEMA = ("doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
          "near_edited double, near_next double, kept_chars long")


class Version:
    """A text with its hashes and fingerprint, computed once."""

    def __init__(self, text: str | None):
        self.text, self.points = text or "", code_points(text)
        self.hashes = PrefixHashes(self.points)
        self.print = fingerprint(self.points, self.hashes)

    def edited(self, following: Version) -> tuple:
        """What COLUMNS say, after the document's id, of this text and its edited version."""
        n = len(self.points)
        kept = n - n // 2
        points = np.concatenate([self.points[:kept], following.points[: n // 2]])
        hashes = PrefixHashes(points, before=self.hashes, kept=kept)
        other = fingerprint(points, hashes)
        text = self.text[:kept] + following.text[: n // 2]
        return (n, hashlib.sha256(text.encode()).hexdigest(), self.print, other, likeness(self.print, other),
                likeness(self.print, following.print), self.hashes.common_extension(0, hashes, 0))


def _rows(rows: list[tuple], names: list[str]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], names=names)


def edited_versions(docs: DataFrame, id: str, text: str) -> DataFrame:
    """Each document against its edited version: the second half replaced by the start of the next text.

    The next document has the next lower id; after the lowest comes the highest.  `near_edited` and
    `near_next` are the likeness of the fingerprints, `kept_chars` is how far the edited version
    agrees from the start.  Null is an empty text.  Rows of equal id follow each other by text.

    Rows are dealt by ranges of ids, so the next document is nearly always the row before.  Only the
    first row of each task waits: its next document is the last of the task before.
    """

    def compared(batches):
        part, before, none = TaskContext.get().partitionId(), None, [None] * (len(COLUMNS) - 1)
        for batch in batches:
            for at in range(0, len(batch), 500):
                out = []
                for doc, body in zip(*(c.to_pylist() for c in batch.slice(at, 500).columns)):
                    own = Version(body)
                    out.append((doc, *own.edited(before), None, None, None) if before else (doc, *none, part, "first", own.text))
                    before, last = own, doc
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), types)], names=names)
        if before:
            row = (last, *none, part, "last", before.text)
            yield pa.RecordBatch.from_arrays([pa.array([c], t) for c, t in zip(row, types)], names=names)

    names = [*COLUMNS, "part", "edge", "edge_text"]
    types = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64(), pa.int64(), pa.int64(), pa.string(), pa.string()]
    known = stored(docs.select(F.col(id).cast("long").alias("id"), text).repartitionByRange("id").sortWithinPartitions("id", text)
                   .mapInArrow(compared, SCHEMA + ", part long, edge string, edge_text string"), "versions")
    edges = known.where("edge is not null")
    # one row for each task, without texts
    follows = (edges.where("edge = 'last'").select(F.col("part").alias("of"))
               .select("of", F.coalesce(F.lag("of").over(Window.orderBy("of")), F.max("of").over(Window.partitionBy())).alias("after")))

    def finished(batches):
        for batch in batches:
            rows = [(doc, *Version(own).edited(Version(next_text))) for doc, own, next_text in zip(*(c.to_pylist() for c in batch.columns))]
            if rows:
                yield _rows(rows, COLUMNS)

    first = edges.where("edge = 'first'").select("part", "doc_id", F.col("edge_text").alias("own"))
    last = edges.where("edge = 'last'").select(F.col("part").alias("after"), F.col("edge_text").alias("next_text"))
    waiting = (first.join(follows, F.col("part") == F.col("of")).join(last, "after").select("doc_id", "own", "next_text")
               .mapInArrow(finished, SCHEMA))
    return known.where("edge is null").select(*COLUMNS).unionByName(waiting)
