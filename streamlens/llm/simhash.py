"""SimHash near-duplicates: fingerprints of word shingles, linked through anchor points.

Two 64-bit fingerprints that differ in few bits must agree closely on one of three blocks of bits.
Each block has a covering code: every block value lies within one bit of a code word, its home
anchor.  A fingerprint is placed at its home and visits every anchor within covering radius plus
the block's share of the threshold, so any close pair meets at a home.  Comparing there, rather
than looking up each flipped bit pattern, needs a third fewer copies of the data.
"""

from __future__ import annotations

from itertools import accumulate

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamlens.llm.components import components, forest
from streamlens.llm.storage import stored

LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))
BLOCKS = ((0, 22), (22, 21), (43, 21))  # first bit and number of bits
CODED = 15  # bits of a block under the Hamming(15, 11) code; the others are their own code
CROWD = 4096  # fingerprints at home in one anchor that one task compares; larger crowds are split
PAIRS = 4_000_000  # pairs compared at once


def simhash(text: str | None, width: int) -> int:
    """The majority of each bit over the XXH64 (seed 42) of all word shingles, as unsigned 64-bit."""
    words = (text or "").encode().translate(LOWER).split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = list(accumulate(len(w) + 1 for w in words))
    starts, digest = [0, *ends], xxhash.xxh64_intdigest
    spans = zip(starts, ends[width - 1:]) if len(words) >= width else [(0, len(joined) + 1)]
    hashes = np.array([digest(joined[a:b - 1], 42) for a, b in spans], dtype="<u8")
    ones = np.zeros(64, dtype=np.int64)
    for at in range(0, len(hashes), 100_000):
        part = hashes[at:at + 100_000].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def simhash_column(text: Column, width: int) -> Column:
    """`simhash` of a text column as a long; null and blank texts get 0."""

    @F.pandas_udf("long")
    def hashed(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([simhash(t, width) for t in texts], dtype=np.uint64).view(np.int64))

    return hashed(text)


def _code_tables() -> tuple[np.ndarray, np.ndarray]:
    """Of each 15-bit value: the code word within one bit, and all code words within two (else -1)."""
    value = np.arange(1 << CODED)
    syndrome = np.zeros_like(value)
    for bit in range(CODED):
        syndrome ^= np.where(value >> bit & 1, bit + 1, 0)
    flip = np.where(syndrome > 0, 1 << np.maximum(syndrome - 1, 0), 0)
    near = np.full((len(value), CODED // 2 + 1), -1)
    near[:, 0] = value ^ flip
    filled = np.ones(len(value), dtype=int)
    for p in range(1, CODED + 1):
        for q in range(p + 1, CODED + 1):
            rows = np.flatnonzero(syndrome == p ^ q)
            near[rows, filled[rows]] = value[rows] ^ (1 << p - 1) ^ (1 << q - 1)
            filled[rows] += 1
    return near[:, 0], near


def anchor_places(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(anchor, 0 at home or 1 as a visitor, fingerprint) for each place of each fingerprint."""
    home, near = _code_tables()
    anchors, visits, who = [], [], []
    for k, (first, width) in enumerate(BLOCKS):
        block = (prints >> np.uint64(first)).astype(np.int64) & (1 << width) - 1
        coded, free = block & (1 << CODED) - 1, block >> CODED << CODED
        at_home = free | home[coded]
        flips = at_home[:, None] ^ (1 << np.arange(CODED, width))
        around = np.where(near[coded] >= 0, free[:, None] | near[coded], -1)
        for places, visit in ((at_home[:, None], 0), (np.hstack([around, flips]), 1)):
            row, column = np.nonzero(places >= 0)
            anchors.append(places[row, column] | k << 32)
            visits.append(np.full(len(row), visit))
            who.append(prints[row])
    return np.concatenate(anchors), np.concatenate(visits), np.concatenate(who)


def _placed(batches):
    for batch in batches:
        prints = batch.column(0).to_numpy(zero_copy_only=False).view(np.uint64)
        for at in range(0, len(prints), 20_000):
            anchor, visit, who = anchor_places(prints[at:at + 20_000])
            yield pa.RecordBatch.from_arrays([pa.array(anchor), pa.array(visit.astype(np.int8)), pa.array(who.view(np.int64))],
                                             names=["anchor", "visit", "print"])


def _meetings(max_bits: int):
    """Link the visitors of an anchor to those at home; rows come sorted by place, home first."""

    def linked(batches):
        home_at, home = np.empty(0, np.int64), np.empty(0, np.uint64)
        last = None
        for batch in batches:
            place, visit, who = (batch.column(i).to_numpy(zero_copy_only=False) for i in range(3))
            who = who.view(np.uint64)
            if not len(place):
                continue
            # those at home in the place where the batch before ended may still get visitors
            keep = home_at == place[0]
            home_at = np.concatenate([home_at[keep], place[visit == 0]])
            home = np.concatenate([home[keep], who[visit == 0]])
            guest_at, guest = place[visit == 1], who[visit == 1]
            first, past = np.searchsorted(home_at, guest_at), np.searchsorted(home_at, guest_at, "right")
            total = np.cumsum(past - first)
            at = 0
            while at < len(guest):
                to = max(at + 1, int(np.searchsorted(total, (total[at - 1] if at else 0) + PAIRS, "right")))
                n = past[at:to] - first[at:to]
                a = np.repeat(guest[at:to], n)
                b = home[np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + np.repeat(first[at:to], n)]
                close = (np.bitwise_count(a ^ b) <= max_bits) & (a != b)
                if close.any():
                    x, y = forest(a[close].view(np.int64), b[close].view(np.int64))
                    yield pa.RecordBatch.from_arrays([pa.array(x), pa.array(y)], names=["a", "b"])
                at = to

    return linked


def _split_crowds(places: DataFrame, prints: DataFrame) -> DataFrame:
    """Deal anchors where many are at home over cells, so that each pair still meets in one cell."""
    crowds = stored(prints.mapInArrow(_placed, "anchor long, visit byte, print long").where("visit = 0")
                    .groupBy("anchor").count().where(F.col("count") > CROWD)
                    .select("anchor", F.ceil(F.col("count") / CROWD).cast("int").alias("cells")), "crowds")
    if crowds.isEmpty():
        return places.select(F.col("anchor").alias("place"), "visit", "print")
    own = F.pmod(F.xxhash64("print"), F.col("cells")).cast("int")
    cell = F.explode(F.expr("sequence(0, cells - 1)"))
    return (places.join(crowds, "anchor", "left").withColumn("cells", F.coalesce("cells", F.lit(1)))
            .select("anchor", "visit", "print", "cells", own.alias("own"), cell.alias("other"))
            .select(F.xxhash64("anchor", F.when(F.col("visit") == 0, F.struct("own", "other"))
                               .otherwise(F.struct(F.col("other").alias("own"), F.col("own").alias("other")))).alias("place"),
                    "visit", "print"))


def simhash_components(docs: DataFrame, id: str, text: str, width: int, max_bits: int) -> DataFrame:
    """Near-duplicate groups of `docs`: (id, fingerprint: long, component_id).

    Fingerprints that differ in at most `max_bits` (up to 5) bits are linked, and `component_id` is
    the smallest id reachable over links.  Null, empty and blank texts share fingerprint 0.  Only the
    id and the fingerprint of a document are kept; equal fingerprints are compared once, whatever
    their number.  Repeated rows give repeated rows; an empty table gives an empty one.
    """
    if not 0 <= max_bits <= 5:
        raise ValueError("the anchors find pairs that differ in up to 5 bits")
    hashed = stored(docs.select(F.col(id).alias("id"), simhash_column(F.col(text), width).alias("print")), "simhash")
    first = hashed.groupBy("print").agg(F.min("id").alias("first"))
    prints = hashed.select("print").distinct()
    places = _split_crowds(prints.mapInArrow(_placed, "anchor long, visit byte, print long"), prints)
    links = (places.repartition("place").sortWithinPartitions("place", "visit")
             .mapInArrow(_meetings(max_bits), "a long, b long"))
    groups = components(links).withColumnRenamed("node", "print")
    known = stored(first.join(groups, "print", "left")
                   .select("print", "first", F.coalesce("component", "print").alias("group")), "prints")
    smallest = known.groupBy("group").agg(F.min("first").alias("component_id"))
    members = known.join(smallest, "group").select("print", "component_id")
    return hashed.join(members, "print").select(F.col("id").alias(id), F.col("print").alias("fingerprint"), "component_id")
