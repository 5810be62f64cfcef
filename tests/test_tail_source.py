import os
import random
import re

import pytest

from streamlens.sources import tail
from streamlens.sources.tail import TailFilesSource, complete_end, is_blank, read_lines, split_lines


def test_split_and_hold_back(scratch):
    data = "a\n\nb\r\n你好\rpar".encode("utf-8")
    assert list(split_lines(data, 0)) == [(2, "a"), (3, ""), (6, "b"), (13, "你好")]
    path = os.path.join(scratch, "f.log")
    with open(path, "wb") as fh:
        fh.write(data)
    assert complete_end(path, len(data), 0) == 13
    with open(path, "ab") as fh:
        fh.write(b"\r")
    assert complete_end(path, len(data) + 1, 0) == 13


def test_any_stops_and_block_sizes_give_every_line_once(scratch, monkeypatch):
    draw = random.Random(5)
    for trial in range(300):
        monkeypatch.setattr(tail, "BLOCK", draw.choice([1, 2, 3, 7, 1000]))
        path, whole, done, got = os.path.join(scratch, f"r{trial}.log"), b"", 0, []
        for _ in range(6):
            more = bytes(draw.choices(b"ab\r\n", k=draw.randrange(6)))
            whole += more
            with open(path, "ab") as fh:
                fh.write(more)
            end = complete_end(path, len(whole), done)
            got += read_lines(path, done, end)
            done = end
        held = whole[:-1] if whole.endswith(b"\r") else whole  # a line feed may still follow
        wanted = [(m.end(), m[1].decode()) for m in re.finditer(rb"([^\r\n]*)(?:\r\n|\r|\n)", held)]
        assert got == wanted


def test_a_large_range_is_read_by_several_tasks(scratch, monkeypatch):
    draw = random.Random(6)
    os.makedirs(f"{scratch}/many")
    for trial in range(200):
        monkeypatch.setattr(tail, "BLOCK", draw.choice([1, 2, 5, 1000]))
        monkeypatch.setattr(tail, "PIECE", draw.choice([1, 3, 8, 20]))
        name, data = f"r{trial}.log", bytes(draw.choices(b"abc\r\n", k=draw.randrange(60)))
        with open(f"{scratch}/many/{name}", "wb") as fh:
            fh.write(data)
        reader = tail.TailFilesReader({"path": f"{scratch}/many", "pattern": name})
        end = reader.latestOffset({})
        tasks = reader.partitions({}, end)
        held = data[:-1] if data.endswith(b"\r") else data
        wanted = [(f"r{trial}", m.end(), m[1].decode()) for m in re.finditer(rb"([^\r\n]*)(?:\r\n|\r|\n)", held) if m[1]]
        assert [row for task in tasks for row in reader.read(task)] == wanted
        assert all(t.end - t.start <= tail.PIECE for t in tasks)


def test_blank_lines_follow_the_batch_rule():
    assert is_blank("") and is_blank(" \t\u3000\x1c")
    assert not is_blank("\xa0") and not is_blank(" \x85 ") and not is_blank("x")


def _run(spark, folder, ckpt, out):
    q = (spark.readStream.format("tail_lines").option("path", folder).load()
         .writeStream.format("parquet").option("path", out)
         .option("checkpointLocation", ckpt).trigger(availableNow=True).start())
    q.awaitTermination(300)
    return q


def test_tail_resumes_at_saved_offsets(spark, scratch):
    spark.dataSource.register(TailFilesSource)
    folder = os.path.join(scratch, "logs")
    os.makedirs(folder)
    with open(os.path.join(folder, "0.txt"), "wb") as fh:
        fh.write(b"a\n\nb\n")
    with open(os.path.join(folder, "1.txt"), "wb") as fh:
        fh.write("你好\r\npar".encode("utf-8"))
    ckpt, out = os.path.join(scratch, "ckpt"), os.path.join(scratch, "out")
    assert _run(spark, folder, ckpt, out).exception() is None
    first = sorted(tuple(r) for r in spark.read.parquet(out).collect())
    assert first == [("0", 2, "a"), ("0", 5, "b"), ("1", 8, "你好")]
    with open(os.path.join(folder, "1.txt"), "ab") as fh:
        fh.write(b"tial\n")
    assert _run(spark, folder, ckpt, out).exception() is None
    after = sorted(tuple(r) for r in spark.read.parquet(out).collect())
    assert after == first + [("1", 16, "partial")]
    with open(os.path.join(folder, "0.txt"), "wb") as fh:
        fh.write(b"a\n")
    with pytest.raises(Exception, match="shrank"):
        _run(spark, folder, ckpt, out)
