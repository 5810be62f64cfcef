import hashlib
import random

import pytest

from streamlens.llm import mixing, revisions
from streamlens.llm.spans import PrefixHashes, code_points, fingerprint, likeness


def filled(sizes, weights, share, epochs):
    """Capped water-filling, one round after the other."""
    left, open_, target = share * sum(sizes), {i for i, s in enumerate(sizes) if s}, [0.0] * len(sizes)
    while open_:
        level = left / sum(weights[i] for i in open_)
        full = {i for i in open_ if level * weights[i] >= epochs * sizes[i]}
        for i in full or open_:
            target[i] = min(epochs * sizes[i], level * weights[i])
        left -= sum(target[i] for i in full)
        open_ = open_ - full if full else set()
    return target


@pytest.mark.parametrize("share", [0.4, 1.5, 3.0])
def test_sources_get_their_targets(make_docs, share):
    draw = random.Random(7)
    sources = [draw.choice(["b", "a", "é", "Z", None, "rare"] + ["b"] * 5) for _ in range(300)]
    texts = [None if draw.random() < 0.02 else "w\x0b" * draw.randint(0, 60 if s != "rare" else 2) for s in sources]
    rows = mixing.mix(make_docs(texts, sources=sources), "doc_id", "text", "source", [3, 1, 2], share, 2, seed=1).collect()
    assert sorted(r.doc_id for r in rows) == list(range(300))
    assert all(r.size == len((texts[r.doc_id] or "").split()) and 0 <= r.taken <= 2 * r.size for r in rows)
    names = sorted({s for s in sources if s}) + [None]
    sizes = [sum(r.size for r in rows if r.source == s) for s in names]
    for s, size, target in zip(names, sizes, filled(sizes, [3, 1, 2] * 2, share, 2)):
        own = [r for r in rows if r.source == s]
        assert own[0].source_size == size and own[0].target == pytest.approx(target)
        assert abs(sum(r.taken for r in own) - target) <= 1
    assert sorted(mixing.mix(make_docs(texts, sources=sources), "doc_id", "text", "source", [3, 1, 2], share, 2, seed=1).collect()) == sorted(rows)


def test_mix_repeats_rows_and_takes_an_empty_table(make_docs):
    docs = make_docs(["a b", "c", None], sources=["x", "x", "y"])
    mixed = mixing.mix(docs, "doc_id", "text", "source", [1], 2, 2, seed=1)
    twice = mixing.repeated(docs, "doc_id", mixed)
    assert twice.columns == docs.columns and sorted(r.doc_id for r in twice.collect()) == [0, 0, 1, 1]
    assert mixing.mix(make_docs([]), "doc_id", "text", "source", [1], 2, 2, seed=1).count() == 0


def test_prefix_hashes_compare_spans():
    draw = random.Random(9)
    texts = ["".join(draw.choices("ab🙂", k=60)) for _ in range(2)]
    a, b = (PrefixHashes(code_points(t)) for t in texts)
    for _ in range(500):
        i, j, n = draw.randrange(50), draw.randrange(50), draw.randrange(10)
        assert a.equal(i, b, j, n) == (texts[0][i:i + n] == texts[1][j:j + n])
        same = next((k for k in range(60) if texts[0][i:i + k + 1] != texts[1][j:j + k + 1] or max(i, j) + k >= 60), 60)
        assert a.common_extension(i, b, j) == same


def test_fingerprints_tell_how_alike_texts_are(odd_texts):
    prints = {t: fingerprint(code_points(t), PrefixHashes(code_points(t))) for t in {x or "" for x in odd_texts}}
    assert len(set(prints.values())) == len(prints)
    long = "".join(chr(97 + random.Random(k).randrange(26)) for k in range(4000))
    of = lambda t: fingerprint(code_points(t), PrefixHashes(code_points(t)))
    assert likeness(of(long), of("x" + long)) > 0.9
    assert 0.3 < likeness(of(long), of(long[:2000])) < 0.9
    assert likeness(of(long), of(long[::-1])) < 0.1


def test_short_texts_are_like_versions_that_keep_half_of_them():
    of = lambda t: fingerprint(code_points(t), PrefixHashes(code_points(t)))
    letters = "abcdefghijklmnopqrstuvwxyzABCDEF"
    for n in range(2, 32):
        half = letters[:n - n // 2]
        assert 0.1 < likeness(of(letters[:n]), of(half + "0123456789!?+-*/"[:n // 2])) < 0.9
        assert likeness(of(letters[:n]), of("0123456789!?+-*/"[:n])) == 0


def test_edited_versions_use_the_next_lower_document(make_docs, odd_texts):
    rows = sorted(revisions.edited_versions(make_docs(odd_texts), "doc_id", "text").collect())
    texts = [t or "" for t in odd_texts]
    for i, (row, text) in enumerate(zip(rows, texts, strict=True)):
        half = len(text) // 2
        edited = text[:len(text) - half] + texts[i - 1][:half]
        assert (row.doc_id, row.n_chars, row.edited_sha256) == (i, len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert (row.fingerprint == row.edited_fingerprint) == (text == edited)
    assert revisions.edited_versions(make_docs([]), "doc_id", "text").count() == 0
    one = revisions.edited_versions(make_docs(["abcd"]), "doc_id", "text").first()
    assert one.edited_sha256 == hashlib.sha256(b"abab").hexdigest()
