"""Language identification in two steps: the family first, then the language.

A text is a vector of hashed byte pairs and triples. One linear support vector
machine per family chooses the family. Within it there is one machine for each pair
of languages, and the language that wins most of its pairs is chosen. Training takes
a bounded sample of the texts of each language, whole, and only their vectors reach
the program that trains; scoring reads every text whole as well.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridcheck.llm.rows import whole_row, with_results
from gridcheck.llm.workers import ship_library

#: Families of common language codes; any other code is a family of its own.
FAMILIES = {
    "germanic": ("de", "en", "nl", "da", "sv", "no", "nb", "nn", "is", "af"),
    "romance": ("fr", "es", "it", "pt", "ro", "ca", "gl"),
    "slavic": ("ru", "uk", "pl", "cs", "sk", "bg", "sr", "hr", "sl"),
    "uralic": ("fi", "et", "hu"),
}
_FAMILY = {code: family for family, codes in FAMILIES.items() for code in codes}
BITS = 13
LABEL_ROWS = 750  # texts of each language that training reads, give or take the chance of their hashes; all if there are fewer
SAMPLE_ROWS = 6000  # and texts of all languages together, shared evenly among them
_STEP = 1 << 20

_FOLD = np.arange(256, dtype=np.uint32)
_FOLD[65:91] += 32
_FOLD[:65] = 32  # digits, punctuation and blanks are one kind of break
_FOLD[91:97] = 32
_FOLD[123:128] = 32


def _grams(data: np.ndarray) -> np.ndarray:
    """Feature numbers of a text's byte pairs, then of its triples."""
    x = _FOLD[data]
    shift = np.uint32(32 - BITS)
    pair = (x[:-1] * np.uint32(256) + x[1:]) * np.uint32(2654435761)
    triple = (pair[:-1] + x[2:]) * np.uint32(2246822519)
    return np.concatenate([pair >> shift, triple >> shift])


def features(text: str) -> np.ndarray:
    """The text's vector of square-root counts, of length one."""
    data = np.frombuffer(f" {text} ".encode(), np.uint8)
    counts = np.zeros(1 << BITS)
    for at in range(0, len(data) - 2, _STEP):
        counts += np.bincount(_grams(data[at : at + _STEP + 2]), minlength=1 << BITS)
    counts = np.sqrt(counts)
    return counts / np.linalg.norm(counts)


def train_machines(rows: np.ndarray, wanted: np.ndarray, rounds: int = 30) -> np.ndarray:
    """Linear machines with squared hinge loss, one per column of ``wanted``, by accelerated gradient steps.

    ``wanted`` is 1 or -1 for a row that a machine learns from and 0 for one that it
    passes over, so all machines share one matrix of rows. Both sides weigh the same.
    """
    sides = np.maximum([(wanted > 0).sum(0), (wanted < 0).sum(0)], 1)
    weight = np.where(wanted > 0, 0.5 / sides[0], 0.5 / sides[1]).astype(np.float32) * wanted
    w = np.zeros((rows.shape[1], wanted.shape[1]), np.float32)
    ahead, last = w, w
    for k in range(1, rounds * 5):
        slack = np.maximum(0, 1 - wanted * (rows @ ahead))
        w = ahead - 0.4 * (1e-5 * ahead - 2 * (rows.T @ (weight * slack)))
        ahead, last = w + (k / (k + 3)) * (w - last), w
    return w


class LanguageModel(NamedTuple):
    """Families, the languages of each, the pairs of languages told apart, and a column of weights per family and pair."""

    families: list[str]
    languages: dict[str, list[str]]
    pairs: list[tuple[str, str]]
    weights: np.ndarray

    def predict(self, text: str | None) -> tuple[str, float]:
        """The language and how sure the machines are of it, from 0 to 1; ``und`` without any letter."""
        if text is None or not self.families or not any(map(str.isalpha, text)):
            return "und", 0.0
        margins = features(text) @ self.weights[:-1] + self.weights[-1]
        sure = lambda margin: 1 / (1 + np.exp(-2 * margin))
        kinds, duels = np.split(margins, [len(self.families)])
        best = int(np.argmax(kinds))
        won = {x: [] for x in self.languages[self.families[best]]}
        for (first, second), margin in zip(self.pairs, duels.tolist(), strict=True):
            if first in won:
                won[first].append(margin)
                won[second].append(-margin)
        top = max(won, key=lambda x: (sum(m > 0 for m in won[x]), sum(won[x])))
        family = sure(kinds[best] - np.max(np.delete(kinds, best), initial=-1))
        return top, float(family * sure(min(won[top], default=1.0)))


def label_sample(labelled: DataFrame, text: str, lang: str, key: str, label_rows: int, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """Texts with a letter of each language, chosen by the hash of key and text; all if there are no more.

    About ``label_rows`` of each language, and ``sample_rows`` in all. Copies of a row
    are chosen together.
    """
    usable = labelled.select(F.col(key).alias("_key"), F.col(text).alias("_text"), F.col(lang).alias("_lang"))
    usable = usable.where(F.col("_text").rlike(r"\p{L}") & F.col("_lang").isNotNull())
    counts = usable.groupBy("_lang").agg(F.count("*").alias("_n"))
    share = F.least(F.lit(float(label_rows)), sample_rows / F.count("*").over(Window.partitionBy()))
    counts = counts.select("_lang", (share / F.col("_n")).alias("_share"))
    place = F.pmod(F.xxhash64("_key", "_text"), F.lit(2**31)) / 2.0**31
    return usable.join(F.broadcast(counts), "_lang").where(place < F.col("_share")).select("_text", "_lang")


def train(labelled: DataFrame, text: str = "text", lang: str = "lang", key: str = "doc_id", label_rows: int = LABEL_ROWS) -> LanguageModel:
    """Fits the machines on about ``label_rows`` texts of each language, so that rare ones are learnt too.

    Rows without a letter or label are passed over. Without any labelled text the
    model knows no language and predicts ``und``.
    """

    def sparse(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for some in texts:
            rows = [features(x.as_py()) for x in some]
            places = [np.flatnonzero(x).astype(np.uint16) for x in rows]
            parts = [[p.tobytes() for p in places], [x[p].astype(np.float32).tobytes() for x, p in zip(rows, places, strict=True)]]
            yield pa.StructArray.from_arrays([pa.array(x, pa.binary()) for x in parts], ["at", "value"])

    ship_library(labelled.sparkSession)
    sparse.__annotations__ = {"texts": Iterator[pa.Array], "return": Iterator[pa.Array]}
    vector = F.arrow_udf(sparse, "at binary, value binary")("_text").alias("v")
    picked = label_sample(labelled, text, lang, key, label_rows).select("_lang", vector).select("_lang", "v.*").toArrow()
    labels = np.array(picked["_lang"].to_pylist(), object)
    rows = np.zeros((len(labels), (1 << BITS) + 1), np.float32)
    rows[:, -1] = 1
    for row, at, value in zip(rows, picked["at"], picked["value"], strict=True):
        row[np.frombuffer(at.as_buffer(), np.uint16)] = np.frombuffer(value.as_buffer(), np.float32)
    family = np.array([_FAMILY.get(x, x) for x in labels], object)
    families = sorted(set(family))
    languages = {x: sorted(set(labels[family == x])) for x in families}
    pairs = [pair for x in families for pair in combinations(languages[x], 2)]
    wanted = [np.where(family == x, 1, -1) for x in families]
    wanted += [(labels == first).astype(int) - (labels == second) for first, second in pairs]
    wanted = np.array(wanted, np.float32).reshape(len(wanted), len(labels)).T
    return LanguageModel(families, languages, pairs, train_machines(rows, wanted))


def identify(documents: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """Adds ``lang_pred`` and ``lang_score`` from the whole text; all other columns pass through."""

    def predict(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for some in texts:
            got = [model.predict(x.as_py()) for x in some]
            yield pa.StructArray.from_arrays(
                [pa.array([x[0] for x in got], pa.string()), pa.array([x[1] for x in got], pa.float64())], ["lang", "score"]
            )

    ship_library(documents.sparkSession)
    predict.__annotations__ = {"texts": Iterator[pa.Array], "return": Iterator[pa.Array]}
    guess = F.arrow_udf(predict, "lang string, score double")
    found = documents.select(whole_row(documents), guess(F.col(text)).alias("_guess"))
    results = {"lang_pred": F.col("_guess.lang"), "lang_score": F.col("_guess.score")}
    return found.select(*with_results(documents, results))
