"""Log lines assembled from writes cut at arbitrary bytes, against a whole-file split."""

import random
import re
from datetime import datetime

from streamlens.sources import logs
from tests.conftest import rows

T0 = datetime(2024, 1, 1)


def _writes(spark, files, seed):
    rnd = random.Random(seed)
    out = []
    for name, content in files.items():
        data = content.encode("utf-8")
        cuts = sorted(set(rnd.randint(0, len(data)) for _ in range(max(1, len(data) // 4))))
        pieces, last = [], 0
        for c in cuts + [len(data)]:
            pieces.append(data[last:c])
            last = c
        for i, p in enumerate(pieces):
            out.append((name, i, T0, bytearray(p)))
    out += out[:3]  # writes recorded twice
    return spark.createDataFrame(out, "file_name string, chunk_no int, written_ts timestamp, data binary")


def _whole_file_split(files):
    tail, landed = [], []
    for name, content in files.items():
        data = content.encode("utf-8")
        pos, n = 0, 0
        for m in re.finditer(rb"[^\r\n]*(\r\n|\r|\n)|[^\r\n]+$", data):
            piece = m.group(0)
            pos = m.end()
            terminated = bool(m.group(1))
            line = re.sub(rb"(\r\n|\r|\n)$", b"", piece).decode("utf-8")
            n += 1
            if terminated or line:
                landed.append((name, n, line))
            held_back = piece.endswith(b"\r") and pos == len(data)  # a line feed may still follow
            if terminated and not held_back and line.strip(" \t\r\n\f\v　") != "":
                tail.append((name.rsplit(".", 1)[0], pos, line))
    return sorted(tail), sorted(landed)


FILES = {
    "node0001.log": "a\n\nb\r\n你好 wörld\r\r\n  \t\nlast line é",
    "node0002.log": "\r\n\r\nx y\n" + "長い行 " * 50 + "\nend\r",
    "one.txt": "你好\r\npar",
}


def test_lines_match_whole_file_split(spark):
    for seed in range(4):
        chunks = _writes(spark, FILES, seed)
        tail, landed = _whole_file_split(FILES)
        assert rows(logs.tail_lines(chunks)) == tail
        assert rows(logs.file_lines(chunks)) == landed


def test_offsets_and_held_back_line(spark):
    files = {"0.txt": "a\n\nb\n", "1.txt": "你好\r\npar"}
    chunks = _writes(spark, files, 1)
    assert rows(logs.tail_lines(chunks)) == [("0", 2, "a"), ("0", 5, "b"), ("1", 8, "你好")]
    grown = _writes(spark, {"0.txt": "a\n\nb\n", "1.txt": "你好\r\npartial\n"}, 2)
    assert ("1", 16, "partial") in rows(logs.tail_lines(grown))
