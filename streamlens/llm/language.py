"""Identify languages with interpolated Kneser-Ney models of characters.

One model per language gives each letter its probability after the three before it.  The language
whose model needs the fewest nats for a character wins; a text that even this model finds stranger
than the texts it was calibrated on is rejected.
"""

from __future__ import annotations

import functools
import math
import unicodedata
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from streamlens.llm.encoding import in_pieces
from streamlens.llm.storage import stored

ORDER = 4
IN_MEMORY = 1 << 27  # bytes of models that each worker holds; larger ones stay in a table
LETTERS = 0x33480  # code points from here on are not assigned to letters
CHARS = 300_000  # read at once, about


@functools.cache
def _letters() -> np.ndarray:
    """For each code point, 16 bits of its lower-case form, or 0 if it is neither letter nor mark."""
    fold = np.zeros(LETTERS + 1, dtype=np.uint64)
    for point in range(LETTERS):
        sign = chr(point)
        if unicodedata.category(sign)[0] in "LM":
            fold[point] = ord(sign.lower()[0]) & 0xFFFF or 1
    return fold


@functools.cache
def _marks() -> np.ndarray:
    """For each code point, whether it is a mark; marks stand in n-grams but make no text readable by themselves."""
    return np.array([unicodedata.category(chr(point))[0] == "M" for point in range(LETTERS)] + [False])


def grams(text: str | None) -> np.ndarray:
    """For each letter and each gap between words, the last ORDER signs in 16 bits each; none for a text without a letter."""
    points = np.minimum(np.frombuffer((text or "").encode("utf-32-le"), dtype="<u4"), LETTERS)
    signs = _letters()[points]
    if not signs.any() or _marks()[points[signs > 0]].all():
        return np.empty(0, dtype=np.uint64)
    signs = np.concatenate([np.zeros(ORDER, np.uint64), signs[(signs > 0) | (np.append(np.uint64(0), signs[:-1]) > 0)]])
    out = signs[ORDER:].copy()
    for back in range(1, ORDER):
        out |= signs[ORDER - back:-back] << np.uint64(16 * back)
    return out


def _counted(batches):
    """Counts of n-grams by language, merged within a task as it goes."""
    counts: dict[str, tuple[np.ndarray, np.ndarray]] = {}
    for batch in batches:
        table = pa.Table.from_batches([batch])
        for lang in table.column(1).unique().to_pylist():
            texts = table.filter(pa.compute.equal(table.column(1), lang)).column(0).to_pylist()
            for part in in_pieces(texts, CHARS):
                found, n = np.unique(np.concatenate([grams(t) for t in part]), return_counts=True)
                if lang in counts:
                    found, place = np.unique(np.concatenate([counts[lang][0], found]), return_inverse=True)
                    n = np.bincount(place, np.concatenate([counts[lang][1], n])).astype(np.int64)
                counts[lang] = found, n
    for lang, (found, n) in counts.items():
        yield pa.RecordBatch.from_arrays([pa.array([lang] * len(found)), pa.array(found.view(np.int64)), pa.array(n)], names=["lang", "gram", "n"])


def _find(known: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places in a sorted array, and which of `wanted` have one."""
    at = np.searchsorted(known, wanted)
    found = at < len(known)
    found[found] = known[at[found]] == wanted[found]
    return at[found], found


def _levels(gram: np.ndarray):
    """What the models look up for n-grams: by order, the last signs, then the signs before the last."""
    for order in range(1, ORDER + 1):
        part = gram & np.uint64((1 << 16 * order) - 1)
        yield part
        yield part >> np.uint64(16)


@dataclass
class LanguageModels:
    """Sorted arrays of n-grams for each level, with a column of values for each language.

    Values are discounted probabilities of n-grams and, at every second level, the weights that
    contexts give to the next lower order.
    """

    languages: list[str]
    levels: list[tuple[np.ndarray, np.ndarray]]

    @classmethod
    def gathered(cls, languages: list[str], rows: pa.Table) -> LanguageModels:
        """Models from rows (level, gram, lang: place in `languages`, value)."""
        level, gram, lang, value = (rows[c].to_numpy() for c in ("level", "gram", "lang", "value"))
        levels = []
        for k in range(2 * ORDER):
            here = level == k
            known, place = np.unique(gram[here].view(np.uint64), return_inverse=True)
            values = np.full((len(known), len(languages)), k % 2, dtype=np.float32)
            values[place, lang[here]] = value[here]
            levels.append((known, values))
        return cls(languages, levels)

    def log_probabilities(self, gram: np.ndarray) -> np.ndarray:
        """ln p of each n-gram's last sign after the others, a column for each language."""
        p = np.full((len(gram), len(self.languages)), 1 / 65536, dtype=np.float32)
        wanted = list(_levels(gram))
        for k in range(0, 2 * ORDER, 2):
            (known, own), (around, weight) = self.levels[k:k + 2]
            at, found = _find(around, wanted[k + 1])
            p[found] *= weight[at]
            at, found = _find(known, wanted[k])
            p[found] += own[at]
        return np.log(p)

    def entropies(self, texts: list[str | None]) -> np.ndarray:
        """Nats per character of each text under each language; NaN for texts without a letter."""
        coded = [grams(t) for t in texts]
        n = np.array([len(c) for c in coded])
        out = np.full((len(texts), len(self.languages)), np.nan)
        if n.any():
            different, place = np.unique(np.concatenate(coded), return_inverse=True)
            nats = -self.log_probabilities(different)
            starts = (np.cumsum(n) - n)[n > 0]
            for k in range(len(self.languages)):
                out[n > 0, k] = np.add.reduceat(nats[place, k], starts) / n[n > 0]
        return out

    def identify(self, texts: list[str | None]) -> pd.DataFrame:
        """(lang, score, nats) of each text, as `predict` describes them."""
        out = [pd.DataFrame({"lang": [], "score": [], "nats": []})] if not texts else []
        for part in in_pieces(texts, CHARS):
            nats = self.entropies(part)
            unread = np.isnan(nats[:, 0])
            nats[unread] = 0
            best = nats.argmin(axis=1)
            low = nats.min(axis=1)
            # signs depend on each other, so a text counts as if it had at most 50
            size = np.array([min(len(t), 50) for t in part])
            sure = 1 / np.exp((low[:, None] - nats) * size[:, None]).sum(axis=1)
            out.append(pd.DataFrame({"lang": np.where(unread, "und", np.array(self.languages, dtype=object)[best]),
                                     "score": np.where(unread, 0, sure), "nats": np.where(unread, math.nan, low)}))
        return pd.concat(out, ignore_index=True)


@dataclass
class StoredModels:
    """Models too large for a worker's memory, as a table of the rows that `LanguageModels.gathered` takes."""

    languages: list[str]
    rows: DataFrame


def fit_languages(docs: DataFrame, text: str, lang: str) -> LanguageModels | StoredModels | None:
    """Models of all languages in `lang`, from every labelled document; None if there is none.

    Spark counts the n-grams and, for the lower orders, in how many contexts each occurs.  Every
    n-gram has a row of its own, so the models grow with the corpus; only those that fit into
    IN_MEMORY reach the driver.
    """
    labelled = docs.where(F.col(lang).isNotNull() & F.col(text).isNotNull()).select(F.col(text), F.col(lang).alias("lang"))
    table = stored(labelled.mapInArrow(_counted, "lang string, gram long, n long")
                   .groupBy("lang", "gram").agg(F.sum("n").alias("n")), "grams")
    languages = sorted(r[0] for r in table.select("lang").distinct().collect())
    if not languages:
        return None
    place = F.array_position(F.lit(languages), F.col("lang")).cast("int") - 1
    row = lambda level, gram, value: (F.lit(level).alias("level"), F.col(gram).alias("gram"), place.alias("lang"), value.cast("float").alias("value"))
    levels = []
    for order in range(ORDER, 0, -1):
        once, twice = (F.count(F.when(F.col("n") == k, 1)) for k in (1, 2))
        discount = table.groupBy("lang").agg(((once + 0.5) / (once + 2 * twice + 1)).alias("d"))  # one row for each language
        counts = table.join(F.broadcast(discount), "lang").withColumn("before", F.shiftrightunsigned("gram", 16))
        around = counts.groupBy("lang", "before").agg(F.sum("n").alias("all"), (F.sum("d") / F.sum("n")).alias("weight"))
        seen = counts.join(around, ["lang", "before"])
        levels += [seen.select(*row(2 * order - 2, "gram", (F.col("n") - F.col("d")) / F.col("all"))),
                   around.select(*row(2 * order - 1, "before", F.col("weight")))]
        if order > 1:
            shorter = F.col("gram").bitwiseAND(F.lit((1 << 16 * (order - 1)) - 1))
            table = stored(table.groupBy("lang", shorter.alias("gram")).agg(F.count("*").alias("n")), "grams")
    rows = stored(functools.reduce(DataFrame.unionAll, levels), "models")
    if rows.count() * (8 + 4 * len(languages)) > IN_MEMORY:
        return StoredModels(languages, rows)
    return LanguageModels.gathered(languages, rows.toArrow())


PREDICTION = "lang string, score double, nats double"


def predict(text: Column, models: LanguageModels | None, spark) -> Column:
    """(lang, score, nats) of each text: its language or `und`, how sure that is, and the nats per character.

    Null texts and those without a letter are `und` with score 0, as all are without models.
    """
    shared = spark.sparkContext.broadcast(models)  # at most IN_MEMORY

    @F.pandas_udf(PREDICTION)
    def predicted(texts: pd.Series) -> pd.DataFrame:
        if shared.value is None:
            return pd.DataFrame({"lang": ["und"] * len(texts), "score": 0.0, "nats": math.nan})
        return shared.value.identify(texts.tolist())

    # Spark would run a deterministic function once for a filter on its result and again for the result itself
    return predicted.asNondeterministic()(text)


def _wanted(batches):
    """What each piece of texts looks up in the models."""
    for batch in batches:
        texts = pa.Table.from_batches([batch])
        for piece in texts.column(0).unique().to_pylist():
            for part in in_pieces(texts.filter(pa.compute.equal(texts.column(0), piece)).column(1).to_pylist(), CHARS):
                different = np.unique(np.concatenate([grams(t) for t in part]))
                for level, gram in enumerate(map(np.unique, _levels(different))):
                    yield pa.RecordBatch.from_arrays([pa.array(np.full(len(gram), piece)), pa.array(np.full(len(gram), level, np.int32)),
                                                      pa.array(gram.view(np.int64))], names=["piece", "level", "gram"])


def with_language(docs: DataFrame, text: str, models: LanguageModels | StoredModels | None, name: str) -> DataFrame:
    """`docs` with the prediction for each text, as `predict` gives it, in a column `name`.

    For models in a table, texts are dealt into pieces of about CHARS characters, and each piece
    meets only the rows of the models that its own n-grams look up.
    """
    if not isinstance(models, StoredModels):
        return docs.withColumn(name, predict(F.col(text), models, docs.sparkSession))
    dealt = stored(docs.withColumn("__piece", F.rand()), "texts")
    chars = dealt.agg(F.sum(F.coalesce(F.length(text), F.lit(0)) + 20)).first()[0] or 0
    dealt = dealt.withColumn("__piece", F.floor(F.col("__piece") * (chars // CHARS + 1)))
    parts = dealt.select("__piece", text).mapInArrow(_wanted, "piece long, level int, gram long").join(models.rows, ["level", "gram"])
    languages = models.languages

    def identified(texts: pa.Table, rows: pa.Table) -> pa.Table:
        found = LanguageModels.gathered(languages, rows).identify(texts[text].to_pylist())
        columns = [pa.array(found[c], kind) for c, kind in (("lang", pa.string()), ("score", pa.float64()), ("nats", pa.float64()))]
        return texts.drop_columns("__piece").append_column(name, pa.StructArray.from_arrays(columns, ["lang", "score", "nats"]))

    schema = T.StructType([*docs.schema.fields, T.StructField(name, T.StructType.fromDDL(PREDICTION))])
    return dealt.groupBy("__piece").cogroup(parts.groupBy("piece")).applyInArrow(identified, schema)


def calibrate(found: DataFrame, text: str, lang: str, prediction: str) -> dict[str, float]:
    """For each language the nats per character beyond which a text is rejected.

    `found` has a column `prediction` from `with_language`.  The bound lies a tenth above what all
    but one in a thousand labelled texts of the language need; copies of a text count once.
    """
    texts = (found.where(F.col(lang) == F.col(prediction)["lang"]).groupBy(F.col(lang).alias("known"), F.xxhash64(text).alias("copies"))
             .agg(F.max(F.col(prediction)["nats"]).alias("nats")))
    rows = texts.groupBy("known").agg((1.1 * F.percentile_approx("nats", 0.999, 10_000)).alias("most")).where("most is not null").collect()
    return {r["known"]: r["most"] for r in rows}


def accepted(prediction: Column, most: dict[str, float]) -> Column:
    """Whether a prediction names a language and its text is no stranger than the bound of `calibrate`."""
    bound = F.coalesce(*(F.when(prediction["lang"] == k, F.lit(v)) for k, v in most.items()), F.lit(math.inf))
    return (prediction["lang"] != "und") & (prediction["nats"] <= bound)
