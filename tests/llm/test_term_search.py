import math
import random
import re

import numpy as np
import pytest

from streamlens.llm import term_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_force(docs, items, k):
    """Every search text is scored against every document, term by term."""
    words = [terms(t) for _, t in docs]
    n, total = sum(1 for w in words if w), sum(map(len, words))
    out = []
    for item, text in items:
        scores = []
        for (doc, _), own in zip(docs, words):
            score = 0
            for t in terms(text):
                if t in own:
                    w = math.floor(1000 * math.log((2 * n + 2) / (2 * sum(t in other for other in words) + 1)))
                    score += w * (10 ** 9 * own.count(t) // (1000 * own.count(t) + 8 * (25 + 75 * len(own) * n // total)))
            if score > 0 and doc is not None:
                scores.append((-score, doc))
        out += [(item, rank + 1, doc, -s) for rank, (s, doc) in enumerate(sorted(scores)[:k])]
    return sorted(out)


@pytest.mark.parametrize("part", [1_000_000, 60])
def test_ranks_as_term_by_term_scores_do(spark, odd_texts, monkeypatch, part):
    monkeypatch.setattr(term_search, "ITEM_BYTES", part)
    monkeypatch.setattr(term_search, "CELLS", 300)
    passage = " ".join(odd_texts[9].split()[:12])
    docs = [*enumerate(odd_texts), (None, odd_texts[9]), (98, "É-É é Zebra x"), (99, "zebra ZEBRA 12,zebra")]
    items = [(1, None), (2, "... "), (3, "Zebra, zebra! É"), (4, passage), (5, passage + " and more"), (6, passage + " zebra"), (7, odd_texts[5]),
             (8, "no such words here"), (9, "same same漢字")]
    table = lambda rows, id: spark.createDataFrame([(i, t, "own", "own") for i, t in rows], f"{id} long, text string, doc string, score string")
    found = term_search.rank_documents(table(docs, "doc_id").repartition(3), table(items + items[3:5], "item_id"), "doc_id", "text", "item_id", "text", 4)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, found.collect())) == brute_force(docs, items, 4)


def test_empty_tables(spark):
    table = spark.createDataFrame([(1, "one two")], "id int, text string")
    assert term_search.rank_documents(table.limit(0), table, "id", "text", "id", "text", 3).count() == 0
    assert term_search.rank_documents(table, table.limit(0), "id", "text", "id", "text", 3).count() == 0


def test_shared_parts_add_up_to_each_search_text():
    draw = random.Random(8)
    common = [f"c{n}".encode() for n in range(12)]
    items = [draw.choices(common, k=draw.randint(0, 15)) + [f"own{n}".encode()] * (n % 3) for n in range(40)]
    items += [items[3], common, common + [b"x"]]
    plan = term_search.plan_sharing([list(i) for i in items])
    values = {t: draw.randint(1, 99) for i in items for t in i}
    scores = plan.scores(np.array([[values[t] * n] for t, n in plan.atoms], dtype=np.int64))
    assert scores[:, 0].tolist() == [sum(values[t] for t in i) for i in items]
    assert len(plan.items[-1]) < 12 and plan.sums  # the shared list of terms is added up once
