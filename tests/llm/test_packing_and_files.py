import io
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from streamlens.llm import packing, token_files
from streamlens.llm.storage import new_folder


@settings(max_examples=200, deadline=None)
@given(st.lists(st.tuples(st.integers(1, 4), st.integers(0, 9)), min_size=1, max_size=9), st.integers(4, 9))
def test_planned_cuts_cost_as_little_as_any(steps, window):
    places, prices = [0, *accumulate(s for s, _ in steps)], [0, *(p for _, p in steps)]
    best = [0]
    for j in range(1, len(places)):
        best.append(prices[j] + window + min(best[i] for i in range(j) if places[j] - places[i] <= window))
    assert packing.plan_cuts(np.array(places), np.array(prices), window)[0].tolist() == best


@pytest.mark.parametrize("window", [64, 4096])
def test_pieces_hold_every_token_once_with_little_padding(make_docs, tokenizer, odd_texts, window):
    rows = packing.pack(make_docs(odd_texts), "doc_id", "text", tokenizer, window, end_id=2).collect()
    whole = Tokenizer.from_file(tokenizer)
    for i, text in enumerate(odd_texts):
        own = sorted((r.start, bytes(r.ids), r.doc_tokens) for r in rows if r.doc_id == i)
        ids = np.frombuffer(b"".join(r[1] for r in own), "<u4").tolist()
        assert ids == [*whole.encode(text or "", add_special_tokens=False).ids, 2]
        assert [r[0] for r in own] == [0, *accumulate(len(r[1]) // 4 for r in own)][:-1] and {r[2] for r in own} == {len(ids)}
    sequences = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == sequences.get(r.sequence_id, 0)
        sequences[r.sequence_id] = r.offset + len(r.ids) // 4
    assert max(sequences.values()) <= window
    padding = sum(window - n for n in sequences.values() if n.bit_count() > 1)
    assert padding < (0.15 if window == 64 else 0.02) * sum(sequences.values())
    assert packing.pack(make_docs([]), "doc_id", "text", tokenizer, window, 2).count() == 0


def test_readers_find_single_documents_and_notice_damage():
    docs = [(d, np.arange(n, dtype="<u4").tobytes()) for d, n in [(-5, 3), (1, 0), (7, 400_000), (7, 2), (8, 300_000), (20, 1)]]
    file = io.BytesIO()
    writer = token_files.TokenFileWriter(file)
    for d in docs:
        writer.add(*d)
    writer.close()
    reader = token_files.TokenFileReader(file)
    assert len(reader.entries) > 2 and list(reader) == docs
    assert list(reader.find([7, 20, 9])) == [d for d in docs if d[0] in (7, 20)]
    raw = bytearray(file.getvalue())
    raw[20] ^= 255
    with pytest.raises(Exception):
        list(token_files.TokenFileReader(io.BytesIO(raw)))


def test_token_files_give_back_all_documents_in_order(spark, make_docs, tokenizer, odd_texts):
    files = token_files.write_token_files(make_docs(odd_texts), "doc_id", "text", tokenizer, new_folder(spark, "test"), 2)
    rows = sorted(token_files.read_token_files(files).collect())
    whole = Tokenizer.from_file(tokenizer)
    assert [r.doc_id for r in rows] == list(range(len(odd_texts)))
    assert all(np.frombuffer(r.ids, "<u4").tolist() == [*whole.encode(t or "", add_special_tokens=False).ids, 2] for r, t in zip(rows, odd_texts))
    assert [r.start for r in rows] == [0, *accumulate(len(r.ids) // 4 for r in rows)][:-1]
    empty = token_files.write_token_files(make_docs([]), "doc_id", "text", tokenizer, new_folder(spark, "test"), 2)
    assert token_files.read_token_files(empty).count() == 0
