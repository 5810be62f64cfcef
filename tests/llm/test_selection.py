import math
import os
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from streamlens.llm import language, quality, queries


@pytest.fixture(scope="module")
def small(data_root):
    return os.path.join(data_root, "sf0.01")


def test_kth_largest(spark):
    values = [0.5, 0.5, 0.5, -3.0, 7.25, 1e9, 2.0, 2.0]
    table = spark.createDataFrame([(v,) for v in values], "v double")
    assert [quality.kth_largest(table, "v", k) for k in range(1, 9)] == sorted(values, reverse=True)


def test_the_draw_keeps_good_and_drops_bad_documents(spark, small):
    docs, labels = queries.table(spark, small, "documents"), queries.table(spark, small, "labels")
    fitted = labels.where("doc_id % 2 = 0")
    kept = queries.with_quality(docs, fitted).join(labels.where("doc_id % 2 = 1").select("doc_id", "quality"), "doc_id")
    shares = {r.quality: r.share for r in kept.groupBy("quality").agg(F.avg(F.col("kept").cast("int")).alias("share")).collect()}
    assert shares[1] > 0.99 and shares[0] < 0.05


def test_a_wide_draw_keeps_good_documents_among_much_junk(spark):
    docs = spark.range(40_000).selectExpr("id", "if(id % 80 = 0, 'good', null) as text")
    ratios = np.zeros(2 * quality.SLOTS)
    ratios[quality.features("good")] = math.log(60)  # a chance of 0.6 against 0.01
    kept = lambda **how: quality.resample(docs, "id", "text", ratios, 0.01, 1, **how).where("kept").groupBy().agg(F.count("text"), F.count("*")).first()
    assert kept()[0] < 400
    good, both = kept(lost=1e-4)
    assert good == 500 and both < 12_000


def test_a_target_may_differ_in_vocabulary_alone(spark):
    """The weights are those of counts in dictionaries, and the draw keeps the texts about the target's subject."""
    draw = np.random.default_rng(7)
    words = {about: ["".join(draw.choice(list("abcdefgh"), 6)) for _ in range(40)] for about in ("sea", "tax")}
    texts = [" ".join(draw.choice(words["sea" if n % 2 else "tax"], 60)) for n in range(600)]
    docs = spark.createDataFrame(list(enumerate(texts)), "id long, text string").repartition(3)
    ratios = quality.fit_importance(docs, "text", F.expr("id % 2 = 1 and id < 400"), vocabulary=True)
    counts = [Counter(s for n, t in enumerate(texts) if keep(n) for s in quality.features(t, 4).tolist()) for keep in (lambda n: True, lambda n: n % 2 and n < 400)]
    total = [Counter() for _ in counts]
    for of, own in zip(total, counts):
        for slot, n in own.items():
            of[slot // quality.SLOTS] += n
    for slot, n in counts[0].items():
        kind = slot // quality.SLOTS
        expected = n * total[1][kind] / total[0][kind]
        assert ratios[slot] == pytest.approx(math.log((counts[1][slot] + quality.PRIOR) / (expected + quality.PRIOR)))
    kept = [r.id for r in quality.resample(docs, "id", "text", ratios, 0.5, 1).where("kept").collect()]
    assert len(kept) > 290 and sum(i % 2 for i in kept) > 0.97 * len(kept)
    assert (quality.features(texts[0]) < 2 * quality.SLOTS).all()


def test_odd_documents_have_a_defined_quality(make_docs, odd_texts, spark):
    labels = spark.createDataFrame([(i, 1) for i in range(9)], "doc_id long, quality int")
    rows = {r.doc_id: r for r in queries.with_quality(make_docs(odd_texts), labels).collect()}
    assert len(rows) == len(odd_texts) and rows[0].log_weight == rows[1].log_weight == rows[2].log_weight == 0
    assert all(rows[i].kept for i in range(40))
    assert queries.with_quality(make_docs([]), labels.limit(0)).count() == 0


def test_languages_of_held_out_documents(spark, small):
    docs = queries.table(spark, small, "documents").select("doc_id", "lang")
    rows = queries.document_languages(spark, small).join(docs, "doc_id").where("held_out and lang is not null").collect()
    assert sum(r.lang == r.lang_pred for r in rows) > 0.97 * len(rows) > 0
    assert all(0 <= r.score <= 1 for r in rows)


def kneser_ney(text):
    """ln p of a sign after three others, by the textbook's recursion over counts in dictionaries."""
    tables = {language.ORDER: Counter(language.grams(text).tolist())}
    for order in range(language.ORDER - 1, 0, -1):
        tables[order] = Counter(g % (1 << 16 * order) for g in tables[order + 1])

    def p(gram, order=language.ORDER):
        if order == 0:
            return 1 / 65536
        counts, gram = tables[order], gram % (1 << 16 * order)
        once, twice = (sum(n == k for n in counts.values()) for k in (1, 2))
        discount = (once + 0.5) / (once + 2 * twice + 1)
        around = [n for g, n in counts.items() if g >> 16 == gram >> 16]
        lower = p(gram, order - 1)
        return (max(counts[gram] - discount, 0) + discount * len(around) * lower) / sum(around) if around else lower

    return lambda gram: math.log(p(gram))


def test_models_follow_the_formula_and_reject_strange_texts(spark, make_docs):
    texts = ["the cat sat on the mat " * 5, "der hund und die katze " * 5, "12 !?", None, "", "zzqx xqzz qqxz " * 9]
    langs = ["en", "de", None, None, None, None]
    docs = make_docs(texts, langs=langs)
    models = language.fit_languages(docs, "text", "lang")
    grams = np.unique(language.grams("the cat und der hat then ende zz"))
    for column, lang in enumerate(models.languages):
        expected = list(map(kneser_ney(texts[langs.index(lang)]), grams.tolist()))
        assert models.log_probabilities(grams)[:, column].tolist() == pytest.approx(expected, rel=1e-3)
    found = docs.withColumn("is", language.predict(F.col("text"), models, spark))
    bounds = language.calibrate(found, "text", "lang", "is")
    rows = sorted(found.select("doc_id", "is.lang", language.accepted(F.col("is"), bounds)).collect())
    assert [tuple(r)[1:] for r in rows[:5]] == [("en", True), ("de", True), ("und", False), ("und", False), ("und", False)]
    assert not rows[5][2]
    nothing = language.fit_languages(make_docs([]), "text", "lang")
    assert nothing is None and {r[0] for r in docs.select(language.predict(F.col("text"), nothing, spark)["lang"]).collect()} == {"und"}


def test_unseen_n_grams_back_off_however_many_a_language_has(make_docs):
    # invented text: random Chinese signs, nearly every four of them new
    signs = np.random.default_rng(3).integers(0x4E00, 0x9FA5, (20, 15_000))
    docs = make_docs(["".join(map(chr, row)) for row in signs] + ["the cat sat on the mat"], langs=["zh"] * 20 + ["en"])
    models = language.fit_languages(docs, "text", "lang")
    unseen = language.grams("thequickbrownfoxjumpsoverthelazydogandrunsawayfromthefarmer")[language.ORDER:]
    assert len(set(models.log_probabilities(unseen)[:, models.languages.index("zh")].tolist())) == 1


def test_models_in_a_table_predict_the_same(make_docs, odd_texts, monkeypatch):
    docs = make_docs(odd_texts, langs=[None if i < 3 else "abc"[i % 3] for i in range(len(odd_texts))])
    monkeypatch.setattr(language, "CHARS", 20_000)
    found = []
    for size in (language.IN_MEMORY, 0):
        monkeypatch.setattr(language, "IN_MEMORY", size)
        models = language.fit_languages(docs, "text", "lang")
        assert isinstance(models, language.StoredModels) == (size == 0)
        rows = language.with_language(docs, "text", models, "is")
        assert rows.columns == [*docs.columns, "is"]
        found.append({r.doc_id: r["is"] for r in rows.collect()})
    assert len(found[0]) == len(found[1]) == len(odd_texts)
    for i, known in found[0].items():
        assert found[1][i].lang == known.lang
        assert (found[1][i].nats is None) == (known.nats is None)
        assert [found[1][i].score, found[1][i].nats or 0] == pytest.approx([known.score, known.nats or 0], rel=1e-4)


def test_rejection_covers_every_text_once(spark):
    rows = spark.range(30_000).selectExpr("'en' as lang", "greatest(id - 29990, 0) as nats").selectExpr(
        "lang", "concat('text ', nats) as text", "struct(lang, 1D as score, cast(nats as double) as nats) as is")
    assert language.calibrate(rows, "text", "lang", "is") == {"en": pytest.approx(1.1 * 9)}


def test_an_unlabelled_corpus_keeps_its_readable_texts(spark, make_docs):
    docs = make_docs(["some words", "12 !?", None, "", "漢字", "7é"])
    rows = corpus_pipeline.keep_readable(spark, docs, "").collect()
    assert sorted((r.doc_id, r.lang) for r in rows) == [(0, None), (4, None), (5, None)]


def test_null_and_repeated_ids_lose_no_text_and_keep_no_copy(spark):
    texts = [" ".join(f"{a}{b}" for b in range(60)) for a in "vwxyz"]
    rows = [(None, texts[0]), (None, texts[1]), (1, texts[2]), (1, texts[2]), (1, texts[3]), (2, texts[4]), (None, texts[4])]
    docs = spark.createDataFrame([(*r, "s") for r in rows], "doc_id long, text string, source string")
    kept = corpus_pipeline.keep_distinct(spark, docs, "")
    assert sorted((r.text, r.doc_id) for r in kept.collect()) == list(zip(texts, [None, None, 1, 1, 2]))
    mixed = [r.text for r in corpus_pipeline.mix_sources(spark, kept, "").collect()]
    assert set(mixed) == set(texts) and 7 <= len(mixed) <= 8


def test_stages_take_odd_tables(spark, data_root):
    folder = os.path.join(data_root, "odd")
    docs = queries.table(spark, folder, "documents").withColumns({"kept": F.lit("own"), "score": F.lit(1), "fingerprint": F.lit(2)})
    for name, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, docs, folder)
        assert out.columns == docs.columns, name
        assert out.where("kept = 'own' and score = 1 and fingerprint = 2").count() == out.count() > 0
        assert stage(spark, docs.limit(0), folder).count() == 0
    assert corpus_pipeline.run(spark, folder).count() > 0


def test_marks_alone_are_no_letters():
    models = language.LanguageModels(["en"], [(np.empty(0, np.uint64), np.empty((0, 1), np.float32))] * 8)
    assert models.identify(["\u2764\ufe0f 12", "\u0301\u0323", "a\u0301", ""])["lang"].tolist() == ["und", "und", "en", "und"]
