import os
import random

import pytest

DOCS = "doc_id long, text string, lang string, source string, kept string, id string"


@pytest.fixture(scope="session")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="session")
def make_docs(spark):
    """Documents with two extra columns whose names the operators also use."""

    def make(texts, langs=None, sources=None):
        rows = [(i, t, langs[i] if langs else None, sources[i] if sources else None, "own", "own") for i, t in enumerate(texts)]
        return spark.createDataFrame(rows, DOCS).repartition(3)

    return make


@pytest.fixture(scope="session")
def odd_texts():
    """Invented texts, with null, empty, blank, repeated and very long ones among them."""
    draw = random.Random(5)
    words = ["".join(draw.choices("abcdeéß", k=draw.randint(1, 8))) for _ in range(300)]
    sentence = lambda n: " ".join(draw.choices(words, k=n)).capitalize() + "."
    texts = [" ".join(sentence(draw.randint(1, 12)) for _ in range(draw.randint(1, 30))) for _ in range(40)]
    return [None, "", " \n\t", "a", "漢字 🙂 x.,y", *texts, texts[0], texts[0], texts[1] + " end", "\n".join(texts) * 12, "same " * 9000]
