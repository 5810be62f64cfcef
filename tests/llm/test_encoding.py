import random

import numpy as np
from tokenizers import Tokenizer

from streamlens.llm import attribution, queries
from streamlens.llm.encoding import WordEncoder

SIGNS = ["a", "B", "É", "é", "Σ", "İ", "ß", "1", "漢", ".", ",", "..", "'s", "'LL", "!", " ", "  ", "\n", "\t", "\xa0", "🙂", "क्", "-",
         "<|endoftext|>", "<|ENDOFTEXT|>", "H\u0331", "E\u0301", "E", "T", "\u0308", "\u0323", "J\u030c"]


def test_words_in_a_row_give_the_tokens_of_the_whole_text(tokenizer, odd_texts):
    draw = random.Random(3)
    texts = [t or "" for t in odd_texts] + ["".join(draw.choices(SIGNS, k=draw.randint(0, 12))) for _ in range(5000)]
    whole = Tokenizer.from_file(tokenizer).encode_batch(texts, add_special_tokens=False)
    ids, spans = WordEncoder(tokenizer).encode(texts), WordEncoder(tokenizer, spans=True).encode(texts)
    assert [np.frombuffer(i, "<u4").tolist() for i in ids] == [e.ids for e in whole]
    assert [list(map(tuple, np.frombuffer(s, "<u4").reshape(-1, 2).tolist())) for s in spans] == [e.offsets for e in whole]


def test_tokens_across_a_boundary_follow_the_rule():
    spans, ends = np.array([[0, 2], [2, 6], [6, 7]]), np.array([3, 7])
    assert attribution.allocate(spans, ends, "first").tolist() == [2, 1]
    assert attribution.allocate(spans, ends, "most").tolist() == [1, 2]
    assert attribution.allocate(spans, ends, "share").tolist() == [1.25, 1.75]


def test_sections_add_up_to_the_document(make_docs, tokenizer, odd_texts):
    whole = Tokenizer.from_file(tokenizer)
    tokens = {i: len(whole.encode(t or "", add_special_tokens=False).ids) for i, t in enumerate(odd_texts)}
    for rule in attribution.RULES:
        rows = attribution.section_tokens(make_docs(odd_texts), "doc_id", "text", tokenizer, end=r"[.!?]", rule=rule).collect()
        assert {r.doc_id for r in rows} == set(tokens)
        for i, n in tokens.items():
            own = sorted((r.section, r.start, r.end, r.n_tokens) for r in rows if r.doc_id == i)
            assert abs(sum(r[3] for r in own) - n) < 1e-6
            assert [r[1] for r in own] == [0, *(r[2] for r in own[:-1])] and own[-1][2] == len(odd_texts[i] or "")
    assert attribution.section_tokens(make_docs([]), "doc_id", "text", tokenizer).count() == 0


def test_tokens_of_cut_words_count_where_they_begin(make_docs, tokenizer, odd_texts):
    whole = Tokenizer.from_file(tokenizer)
    cut = 0
    rows = attribution.section_tokens(make_docs(odd_texts), "doc_id", "text", tokenizer, end=queries.SECTION).collect()
    for i, text in enumerate(odd_texts):
        own = sorted((r.start, r.end, r.n_tokens) for r in rows if r.doc_id == i)
        spans = whole.encode(text or "", add_special_tokens=False).offsets
        assert [n for _, _, n in own] == [sum(a <= s < b for s, _ in spans) for a, b, _ in own]
        assert all(b - a <= 256 or "\n" not in text[a:b - 1] for a, b, _ in own)
        cut += sum(s < b < e for _, b, _ in own[:5] for s, e in spans)
    assert cut > 10
