"""Align the tokens that two tokenizers make of the same texts.

Both token sequences cover the same bytes, so an offset where a token of each ends cuts both texts
of ids into groups that cover the same bytes.  The last tokens of a group end together: they are a
link, and how often a pair of ids is linked in the whole corpus tells which ids stand for each other.
"""

from __future__ import annotations

import functools
import itertools
import json

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamlens.llm.encoding import in_pieces
from streamlens.llm.storage import stored

CHUNK = 4_000_000  # links whose counts are looked up together
# how byte-level vocabularies cut a text before they merge bytes
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def _byte_signs() -> dict[str, int]:
    """The sign that a byte-level vocabulary writes for each byte: visible ones stand for themselves."""
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + n): b for n, b in enumerate(hidden)}


class ByteLevelTokens:
    """Token ids of texts under a byte-level BPE vocabulary in a JSON file, and the bytes of each token.

    Merging in the order of the ids gives the same tokens several times faster, so that is done where
    the file merges in this order and cuts texts by the usual pattern.
    """

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        special = {t["content"] for t in spec["added_tokens"]}
        signs = _byte_signs()
        ranks = {bytes(map(signs.__getitem__, t)): i for t, i in spec["model"]["vocab"].items() if t not in special}
        self.pieces = _by_id({i: t for t, i in ranks.items()})
        made = [spec["model"]["vocab"]["".join(m if isinstance(m, list) else m.split(" "))] for m in spec["model"]["merges"]]
        cuts = spec["pre_tokenizer"] or {}
        if made == sorted(made) and spec["normalizer"] is None and (cuts.get("type"), cuts.get("add_prefix_space"), cuts.get("use_regex")) == ("ByteLevel", False, True):
            import tiktoken

            quick = tiktoken.Encoding("by rank", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
            self.encode = lambda texts: list(map(quick.encode_ordinary, texts))
        else:
            from tokenizers import Tokenizer

            whole = Tokenizer.from_file(path)
            whole.encode_special_tokens = True
            self.encode = lambda texts: [e.ids for e in whole.encode_batch_fast(texts, add_special_tokens=False)]


class PieceTokens:
    """Token ids of texts under a SentencePiece model, which puts a space before each, and the bytes of each token."""

    def __init__(self, path: str):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        self.pieces = _by_id({i: bytes([int(p[3:5], 16)]) if model.is_byte(i) else p.replace("▁", " ").encode()
                              for i in range(len(model)) for p in [model.id_to_piece(i)]})
        self.encode = lambda texts: model.encode(texts, num_threads=1)


def _by_id(pieces: dict[int, bytes]) -> list[bytes]:
    return [pieces.get(i, b"") for i in range(max(pieces) + 1)]


def _spelled(size: int, *ends: str) -> np.ndarray:
    """For each id its decimal digits with each of `ends` behind them."""
    return np.array([[f"{i}{e}" for e in ends] for i in range(size)], dtype=object)


def shared_ends(a: list[int], b: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """How many tokens of each side end up to each offset at which tokens of both end.

    `a` and `b` hold the lengths of the tokens in bytes.
    """
    a_at = dict(zip(itertools.accumulate(a), itertools.count(1)))
    b_at = dict(zip(itertools.accumulate(b), itertools.count(1)))
    cuts = sorted(a_at.keys() & b_at.keys())
    return tuple(np.fromiter(map(at.__getitem__, cuts), dtype=np.int64, count=len(cuts)) for at in (a_at, b_at))


class Aligner:
    def __init__(self, a_path: str, b_path: str):
        self.a, self.b = ByteLevelTokens(a_path), PieceTokens(b_path)
        self.a_lengths, self.b_lengths = ([len(p) for p in side.pieces] for side in (self.a, self.b))
        self.a_spelled, self.b_spelled = _spelled(len(self.a.pieces), ",", "|"), _spelled(len(self.b.pieces), ",", ";")

    def align(self, texts: list[str]) -> list[tuple[int, int, int, str, bytes]]:
        """(tokens of a, tokens of b, groups, groups as text, links) of each text."""
        return list(map(self._aligned, texts, self.a.encode([" " + t for t in texts]), self.b.encode(texts)))

    def _aligned(self, text: str, a: list[int], b: list[int]) -> tuple[int, int, int, str, bytes]:
        whole = (" " + text).encode()
        if not text or any(b"".join(map(side.pieces.__getitem__, ids)) != whole for side, ids in ((self.a, a), (self.b, b))):
            return 0, 0, 0, "", b""
        i, j = shared_ends(list(map(self.a_lengths.__getitem__, a)), list(map(self.b_lengths.__getitem__, b)))
        a, b = np.array(a), np.array(b)
        links = (a[i - 1].astype(np.uint64) << np.uint64(32)) | b[j - 1].astype(np.uint64)
        # each group lists its ids of a, then those of b; the last of either has another sign behind it
        a_last, b_last = np.zeros(len(a), np.int64), np.zeros(len(b), np.int64)
        a_last[i - 1] = b_last[j - 1] = 1
        a_group, b_group = np.cumsum(a_last) - a_last, np.cumsum(b_last) - b_last
        signs = np.empty(len(a) + len(b), dtype=object)
        signs[np.arange(len(a)) + np.append(0, j)[a_group]] = self.a_spelled[a, a_last]
        signs[np.arange(len(b)) + i[b_group]] = self.b_spelled[b, b_last]
        return len(a), len(b), len(i), "".join(signs.tolist())[:-1], links.tobytes()


@functools.lru_cache(maxsize=2)
def aligner(a_path: str, b_path: str) -> Aligner:
    """This worker's aligner for two vocabulary files."""
    return Aligner(a_path, b_path)


def align_tokens(docs: DataFrame, id: str, text: str, a_path: str, b_path: str) -> DataFrame:
    """Groups of tokens that cover the same bytes of each text: (id, n_a, n_b, n_groups, groups, chunk, links).

    `a_path` is a byte-level BPE vocabulary, given a space and the text; `b_path` a SentencePiece
    model, which adds the space.  Special tokens in texts are plain text.  `groups` reads
    `a1,a2|b1;a3|b2,b3`; `links` holds a pair of ids for each offset where tokens of both end, as
    unsigned 64-bit numbers with the id of a in the upper half; `chunk` numbers documents that lie
    together, for `count_links`.  Null and empty texts have no tokens, nor have those that a tokenizer
    does not give back byte for byte.
    """

    def rows(batches):
        find, chunk, links = aligner(a_path, b_path), TaskContext.get().partitionId() << 32, 0
        for batch in batches:
            at = 0
            for part in in_pieces(batch.column(1).to_pylist()):
                n_a, n_b, n_groups, groups, pairs = zip(*find.align(part))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(at, len(part)), *(pa.array(c, pa.int64()) for c in (n_a, n_b, n_groups)), pa.array(groups, pa.string()),
                     pa.array([chunk] * len(part), pa.int64()), pa.array(pairs, pa.binary())],
                    names=[id, "n_a", "n_b", "n_groups", "groups", "chunk", "links"])
                at += len(part)
                links += sum(n_groups)
                if links >= CHUNK:
                    chunk, links = chunk + 1, 0

    kind = docs.schema[id].dataType.simpleString()
    return docs.select(id, text).mapInArrow(
        rows, f"`{id}` {kind}, n_a long, n_b long, n_groups long, groups string, chunk long, links binary")


def _pairs(batches):
    """Each pair of a chunk once, with the number of its links."""

    def merged(chunk, parts):
        pair, n = np.unique(np.concatenate(parts), return_counts=True)
        return pa.RecordBatch.from_arrays([pa.array(np.full(len(pair), chunk)), pa.array(pair), pa.array(n)], names=["chunk", "pair", "n"])

    now, held = None, []
    for batch in batches:
        for chunk, links in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            if chunk != now and held:
                yield merged(now, held)
                held = []
            now = chunk
            held.append(np.frombuffer(links, dtype=np.int64))
    if held:
        yield merged(now, held)


def count_links(aligned: DataFrame) -> DataFrame:
    """`aligned` without `chunk` and `links`, and with how common each row's links are in the whole table.

    A pair's count is the number of links with its two ids.  `n_best` counts the row's links whose
    pair is the most common of its id of b, ties included; `count_sum` adds up the counts of its links.
    Each chunk of documents meets its own pairs only once, so a pair found everywhere costs a row a
    chunk, and no list of all pairs is gathered or sent around.
    """
    table = stored(aligned.withColumn("n_links", F.col("n_groups")), "aligned")
    pairs = stored(table.select("chunk", "links").mapInArrow(_pairs, "chunk long, pair long, n long"), "pairs")
    counts = pairs.groupBy("pair").agg(F.sum("n").alias("count")).withColumn("b", F.col("pair").bitwiseAND(F.lit(0xFFFFFFFF)))
    best = counts.groupBy("b").agg(F.max("count").alias("most"))
    known = counts.join(best, "b").select("pair", "count", (F.col("count") == F.col("most")).alias("best"))
    wanted = pairs.select("chunk", "pair").join(known, "pair")
    kept = [f for f in table.schema.fields if f.name not in ("chunk", "links")]

    def counted(rows: pa.Table, found: pa.Table) -> pa.Table:
        pair = found["pair"].to_numpy()
        order = np.argsort(pair)
        links = [np.frombuffer(b, dtype=np.int64) for b in rows["links"].to_pylist()]
        at = order[np.searchsorted(pair, np.concatenate(links), sorter=order)]
        ends = np.cumsum([len(x) for x in links])
        total = lambda column: np.diff(np.append(0, np.cumsum(found[column].to_numpy(zero_copy_only=False)[at], dtype=np.int64))[np.append(0, ends)])
        return rows.select([f.name for f in kept]).append_column("n_best", pa.array(total("best"))).append_column("count_sum", pa.array(total("count")))

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept) + ", n_best long, count_sum long"
    return table.groupBy("chunk").cogroup(wanted.groupBy("chunk")).applyInArrow(counted, schema)
