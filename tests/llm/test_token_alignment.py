import os
from collections import Counter

import pytest

from streamlens.llm import token_alignment


@pytest.fixture(scope="module")
def paths():
    folder = os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")


def pieces(paths, text):
    """(id, bytes) of each token on both sides, by the tokenizers' own whole-text encoding."""
    import sentencepiece
    from tokenizers import Tokenizer, decoders

    a = Tokenizer.from_file(paths[0])
    a.encode_special_tokens = True
    hidden = [b for b in range(256) if not (33 <= b <= 126 or 161 <= b <= 172 or 174 <= b <= 255)]
    byte = lambda sign: hidden[ord(sign) - 256] if ord(sign) >= 256 else ord(sign)
    left = [(i, bytes(map(byte, a.id_to_token(i)))) for i in a.encode(" " + text, add_special_tokens=False).ids]
    b = sentencepiece.SentencePieceProcessor(model_file=paths[1])
    right = [(i, bytes.fromhex(b.id_to_piece(i)[3:5]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode()) for i in b.encode(text)]
    return left, right


def brute_force(paths, texts):
    """Every pair of tokens is compared by its end."""
    rows, count = [], Counter()
    for text in texts:
        left, right = pieces(paths, text) if text else ([], [])
        if any(b"".join(p for _, p in side) != (" " + (text or "")).encode() for side in (left, right)):
            left, right = [], []
        ends = lambda side: [sum(len(p) for _, p in side[:k + 1]) for k in range(len(side))]
        a, b = ends(left), ends(right)
        groups, i, j = [], 0, 0
        for cut in [e for e in a if e in b]:
            x, y = a.index(cut) + 1, b.index(cut) + 1
            groups.append(",".join(str(t[0]) for t in left[i:x]) + "|" + ",".join(str(t[0]) for t in right[j:y]))
            i, j = x, y
        links = [(s[0], t[0]) for s, x in zip(left, a) for t, y in zip(right, b) if x == y]
        count.update(links)
        rows.append((len(left), len(right), ";".join(groups), links))
    most = Counter()
    for (_, b), n in count.items():
        most[b] = max(most[b], n)
    return [(na, nb, len(links), g, len(links), sum(count[p] == most[p[1]] for p in links), sum(count[p] for p in links)) for na, nb, g, links in rows]


def test_groups_links_and_counts_are_those_of_all_pairs(make_docs, paths, monkeypatch):
    monkeypatch.setattr(token_alignment, "CHUNK", 40)
    texts = [None, "", " ", "a  b\tc\r\n\n", "plain words, plain words", "<|endoftext|> </s>", "a▁b", "漢字 🙂 é é \x00.", "Ménagé's 12345",
             "plain words, plain words", "x" * 300, "the cat and the dog, " * 9]
    found = token_alignment.count_links(token_alignment.align_tokens(make_docs(texts), "doc_id", "text", *paths))
    rows = {r["doc_id"]: tuple(r[c] for c in ("n_a", "n_b", "n_groups", "groups", "n_links", "n_best", "count_sum")) for r in found.collect()}
    assert [rows[k] for k in range(len(texts))] == brute_force(paths, texts)
    assert rows[6][0] == 0  # the sign that stands for a space does not come back as itself


def test_long_text_and_empty_table(make_docs, paths):
    long = "word and number 17, " * 20_000
    row, = token_alignment.count_links(token_alignment.align_tokens(make_docs([long]), "doc_id", "text", *paths)).collect()
    assert row["n_links"] == row["n_groups"] == row["groups"].count(";") + 1
    none = make_docs([long]).limit(0)
    assert token_alignment.count_links(token_alignment.align_tokens(none, "doc_id", "text", *paths)).count() == 0


def test_vocabulary_without_ranks_is_read_by_its_own_library(paths, tmp_path):
    import json

    spec = json.load(open(paths[0], encoding="utf-8"))
    spec["normalizer"] = {"type": "Lowercase"}
    path = tmp_path / "lower.json"
    path.write_text(json.dumps(spec), encoding="utf-8")
    assert token_alignment.ByteLevelTokens(str(path)).encode([" The CAT"]) == token_alignment.ByteLevelTokens(paths[0]).encode([" the cat"])
