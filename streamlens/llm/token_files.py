"""Token files of which readers decompress only the documents they ask for.

A file is a row of independent zstandard frames, each with the ids of some whole documents and a
checksum.  Behind them lie an index, with the first document of each frame, and the seek table of
the public seekable format, with the sizes and a second checksum of each frame.  Both are skippable
frames, so any zstandard tool still reads the file.

Content of a frame: the number n of documents (64-bit), n document ids (64-bit, signed), n token
counts (64-bit), then all token ids (32-bit), little-endian throughout.
"""

from __future__ import annotations

import struct
import uuid
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from streamlens.llm.encoding import in_pieces, word_encoder
from streamlens.llm.storage import spread, open_folder, open_input, stored

FRAME_BYTES = 1 << 20  # before compression; a larger document has a frame of its own
INDEX_MAGIC, TABLE_MAGIC, FOOTER_MAGIC = 0x184D2A50, 0x184D2A5E, 0x8F92EAB1
ENTRY, FOOTER = np.dtype([("packed", "<u4"), ("size", "<u4"), ("check", "<u4")]), struct.Struct("<IBI")


class TokenFileWriter:
    """Writes documents, in ascending order of their ids, to a file object."""

    def __init__(self, file):
        self.file, self.docs, self.size = file, [], 0
        self.entries, self.firsts = [], []
        self.packer = zstandard.ZstdCompressor(level=3, write_checksum=True)

    def add(self, doc_id: int, ids: bytes) -> None:
        if self.docs and self.size + len(ids) > FRAME_BYTES:
            self._end_frame()
        self.docs.append((doc_id, ids))
        self.size += len(ids)

    def _end_frame(self) -> None:
        numbers = [len(self.docs), *(d for d, _ in self.docs), *(len(ids) // 4 for _, ids in self.docs)]
        content = np.array(numbers, dtype="<i8").tobytes() + b"".join(ids for _, ids in self.docs)
        packed = self.packer.compress(content)
        self.file.write(packed)
        self.entries.append((len(packed), len(content), xxhash.xxh64_intdigest(content) & 0xFFFFFFFF))
        self.firsts.append(self.docs[0][0])
        self.docs, self.size = [], 0

    def close(self) -> None:
        if self.docs:
            self._end_frame()
        index = np.array(self.firsts, dtype="<i8").tobytes()
        table = np.array(self.entries, dtype=ENTRY).tobytes() + FOOTER.pack(len(self.entries), 0x80, FOOTER_MAGIC)
        for magic, content in ((INDEX_MAGIC, index), (TABLE_MAGIC, table)):
            self.file.write(struct.pack("<II", magic, len(content)) + content)


class TokenFileReader:
    """Reads all documents of a seekable file object, or those with given ids."""

    def __init__(self, file):
        self.file = file
        end = file.seek(0, 2)
        n, _, magic = FOOTER.unpack(self._bytes(end - FOOTER.size, FOOTER.size))
        if magic != FOOTER_MAGIC:
            raise ValueError("the file has no seek table")
        table = end - FOOTER.size - n * ENTRY.itemsize
        self.entries = np.frombuffer(self._bytes(table, n * ENTRY.itemsize), ENTRY)
        self.firsts = np.frombuffer(self._bytes(table - 8 - 8 * n, 8 * n), "<i8")
        self.starts = np.append(0, np.cumsum(self.entries["packed"], dtype=np.int64))

    def _bytes(self, at: int, n: int) -> bytes:
        self.file.seek(at)
        return self.file.read(n)

    def frame(self, k: int) -> Iterator[tuple[int, bytes]]:
        """The documents of a frame, after checking its checksum."""
        packed, size, check = (int(x) for x in self.entries[k])
        content = zstandard.ZstdDecompressor().decompress(self._bytes(int(self.starts[k]), packed), max_output_size=size)
        if xxhash.xxh64_intdigest(content) & 0xFFFFFFFF != check:
            raise ValueError(f"frame {k} is damaged")
        n = int.from_bytes(content[:8], "little")
        ids, counts = np.frombuffer(content, "<i8", 2 * n, 8).reshape(2, n)
        ends = 8 + 16 * n + 4 * np.cumsum(counts)
        for doc, count, end in zip(ids.tolist(), counts.tolist(), ends.tolist()):
            yield doc, content[end - 4 * count:end]

    def __iter__(self) -> Iterator[tuple[int, bytes]]:
        for k in range(len(self.entries)):
            yield from self.frame(k)

    def find(self, wanted: Iterable[int]) -> Iterator[tuple[int, bytes]]:
        """The documents with these ids; reads no frame that cannot hold one."""
        wanted = np.unique(np.fromiter(wanted, dtype=np.int64))
        low, high = np.searchsorted(self.firsts, wanted), np.searchsorted(self.firsts, wanted, "right")
        frames = {k for a, b in zip(low, high) for k in range(max(a - 1, 0), b)}
        asked = set(wanted.tolist())
        for k in sorted(frames):
            yield from ((d, ids) for d, ids in self.frame(k) if d in asked)


def write_token_files(docs: DataFrame, id: str, text: str, tokenizer: str, folder: str, end_id: int | None = None) -> DataFrame:
    """Encode every text whole and write the ids to files in ascending order of document ids.

    Returns the files: (file, first_id, docs, tokens).  Only they count: a task that ran twice leaves
    a file that is not listed.  Null texts are empty; `end_id` closes each document.  Rows of equal
    id stay apart, in one file; ids must not be null.  An empty table writes nothing.
    """
    end = b"" if end_id is None else np.array([end_id], "<u4").tobytes()

    def written(batches):
        encoder, file = word_encoder(tokenizer), None
        first, docs, tokens = None, 0, 0
        for batch in batches:
            ids = iter(batch.column(0).to_pylist())
            for texts in in_pieces(batch.column(1).to_pylist()):
                for coded, doc in zip(encoder.encode(texts), ids):
                    if file is None:
                        system, path = open_folder(folder)
                        name = f"{path}/{uuid.uuid4().hex}.tokens.zst"
                        file = system.open_output_stream(name, compression=None)
                        writer, first = TokenFileWriter(file), doc
                    writer.add(doc, coded + end)
                    docs, tokens = docs + 1, tokens + (len(coded) + len(end)) // 4
        if file is not None:
            writer.close()
            file.close()
            yield pa.RecordBatch.from_pydict({"file": [name.rpartition("/")[2]], "first_id": [first], "docs": [docs], "tokens": [tokens]})

    files = (docs.select(F.col(id).cast("long").alias("id"), text).repartitionByRange("id").sortWithinPartitions("id", text)
             .mapInArrow(written, "file string, first_id long, docs long, tokens long"))
    return stored(files, "token-files").withColumn("file", F.concat(F.lit(folder + "/"), "file"))


def read_token_files(files: DataFrame) -> DataFrame:
    """Every document of the listed files: (doc_id, start, ids), `start` counting the tokens before it in all files."""

    def read(batches):
        for batch in batches:
            for name, before in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                with open_input(name) as file:
                    reader = TokenFileReader(file)
                    for k in range(len(reader.entries)):
                        docs, ids = zip(*reader.frame(k))
                        starts = before + np.cumsum([0, *(len(x) // 4 for x in ids)])
                        before = int(starts[-1])
                        yield pa.RecordBatch.from_arrays([pa.array(docs, pa.int64()), pa.array(starts[:-1]), pa.array(ids, pa.binary())],
                                                         names=["doc_id", "start", "ids"])

    before = F.sum("tokens").over(Window.orderBy("first_id")) - F.col("tokens")  # one row for each file
    return spread(files.select("file", before.alias("before"))).mapInArrow(read, "doc_id long, start long, ids binary")
