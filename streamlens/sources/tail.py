"""A streaming source that tails growing text files and resumes at saved byte offsets.

Spark's file source reads a file once and ignores bytes appended later, so growing logs need a
source of their own.  The offset of this source is ``{path: byte after the last complete line}``
and lives in the query checkpoint, so a restarted query reads each byte once.  The driver only
looks at file sizes and the last few bytes of each file; executors read the new byte ranges, a large
one in several tasks, decode each line as UTF-8 and drop blank lines.  The folder may be a local path
or a URI of shared storage that ``pyarrow.fs`` knows.  A line whose
terminator has not arrived yet is held back.  A file that shrinks below its saved offset fails
the query.

Usage::

    spark.dataSource.register(TailFilesSource)
    lines = spark.readStream.format("tail_lines").option("path", folder).load()
"""

from __future__ import annotations

import fnmatch
import os
import re

from pyarrow import fs
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition

TAIL_SCHEMA = "source_id string, offset bigint, line string"
BLOCK = 1 << 20  # bytes read at once
PIECE = 64 << 20  # bytes read by one task
_LINE = re.compile(rb"[^\r\n]*(?:\r\n|\n|\r)")
_VISIBLE_SPACES = frozenset("\x85\xa0\u2007\u202f")  # white space to Python, but not to the batch jobs


_END = re.compile(rb"\r\n|\n|\r")


def _open(path: str):
    system, place = fs.FileSystem.from_uri(path)
    return system.open_input_file(place)


def lines_end(data: bytes, more: bool = False) -> int:
    """Length of the complete lines at the start of ``data``.

    A ``\\r`` in the last place is only final if ``more`` says that no ``\\n`` follows it.
    """
    return max(data.rfind(b"\n"), data.rfind(b"\r", 0, len(data) if more else max(len(data) - 1, 0))) + 1


def complete_end(path: str, size: int, start: int) -> int:
    """Byte position just after the last line terminator in ``[start, size)``.

    A trailing ``\\r`` is not final (a ``\\n`` may follow), so the line before it stays held.
    """
    with _open(path) as fh:
        pos = size
        while pos > start:
            lo = max(start, pos - BLOCK)
            fh.seek(lo)
            end = lines_end(fh.read(pos - lo), more=pos < size)
            if end:
                return lo + end
            pos = lo
    return start


def line_start(path: str, at: int, end: int) -> int:
    """The first start of a line at or after ``at``, which is not the first byte; ``end`` if there is none before it."""
    with _open(path) as fh:
        fh.seek(at - 1)
        held, pos = b"", at - 1
        while pos + len(held) < end:
            held += fh.read(min(BLOCK, end - pos - len(held)))
            found = _END.search(held)
            # a carriage return in the last place may have a line feed behind it
            if found and (found.end() < len(held) or held.endswith(b"\n")):
                return pos + found.end()
            if not found:
                held, pos = b"", pos + len(held)
    return end


def split_lines(data: bytes, base: int):
    """``(offset after terminator, decoded line)`` for every complete line of ``data``."""
    for m in _LINE.finditer(data):
        raw = m.group(0)
        text = raw.rstrip(b"\r\n") if raw.endswith(b"\n") else raw[:-1]
        yield base + m.end(), text.decode("utf-8")


def read_lines(path: str, start: int, end: int):
    """``(offset after terminator, decoded line)`` of a range that ends with a complete line, read in blocks."""
    with _open(path) as fh:
        fh.seek(start)
        held, at = b"", start
        while at + len(held) < end:
            block = fh.read(min(BLOCK, end - at - len(held)))
            if not block:
                raise RuntimeError(f"{path} shrank while it was read")
            held += block
            done = lines_end(held, more=at + len(held) == end)
            yield from split_lines(held[:done], at)
            held, at = held[done:], at + done


def is_blank(line: str) -> bool:
    """Whether a line is empty or white space only, by the rule of the batch jobs."""
    return not line.strip() and _VISIBLE_SPACES.isdisjoint(line)


class FileRange(InputPartition):
    """The lines of a file that start from ``start`` to before ``end``, within the new bytes from ``first`` to ``last``."""

    def __init__(self, path: str, start: int, end: int, first: int, last: int):
        self.path, self.start, self.end, self.first, self.last = path, start, end, first, last


class TailFilesReader(DataSourceStreamReader):
    def __init__(self, options):
        self.folder = options["path"].rstrip("/")
        if "://" not in self.folder:
            self.folder = os.path.abspath(self.folder)
        self.pattern = options.get("pattern", "*")

    def _sizes(self) -> dict[str, int]:
        system, place = fs.FileSystem.from_uri(self.folder)
        files = system.get_file_info(fs.FileSelector(place))
        return {f"{self.folder}/{f.base_name}": f.size for f in sorted(files, key=lambda f: f.base_name)
                if f.type == fs.FileType.File and fnmatch.fnmatch(f.base_name, self.pattern)}

    def initialOffset(self):
        return {}

    def latestOffset(self, start=None, limit=None):
        saved = dict(start or {})
        out = dict(saved)
        for path, size in self._sizes().items():
            done = saved.get(path, 0)
            if size < done:
                raise RuntimeError(f"{path} shrank below its saved offset {done}")
            if size > done:
                out[path] = complete_end(path, size, done)
        return out

    def partitions(self, start, end):
        start, sizes = start or {}, self._sizes()
        for path, done in start.items():
            if end.get(path, 0) < done or sizes.get(path, done) < done:
                raise RuntimeError(f"{path} shrank below its saved offset {done}")
        return [FileRange(p, at, min(at + PIECE, e), start.get(p, 0), e)
                for p, e in sorted(end.items()) for at in range(start.get(p, 0), e, PIECE)]

    def read(self, partition):
        source_id = os.path.splitext(os.path.basename(partition.path))[0]
        start, end = (at if at in (partition.first, partition.last) else line_start(partition.path, at, partition.last)
                      for at in (partition.start, partition.end))
        for offset, line in read_lines(partition.path, start, end):
            if not is_blank(line):
                yield (source_id, offset, line)

    def commit(self, end):
        pass


class TailFilesSource(DataSource):
    """Streaming source ``tail_lines``: options ``path`` (folder) and ``pattern`` (file glob)."""

    @classmethod
    def name(cls):
        return "tail_lines"

    def schema(self):
        return TAIL_SCHEMA

    def streamReader(self, schema):
        return TailFilesReader(self.options)

