"""Quality rules for documents, and removal of lines that a host repeats across documents.

A first pass hashes all lines and stores the hashes, which are counted per host. A
second pass measures each text, takes out its host's repeated lines and rejects the
document if too little is left.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcheck.llm.hashing import IS_SPACE, flat, lines, mix, windows, words
from gridcheck.llm.workers import ship_library

_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))
_LINES = "_row long, _host string, _lines array<long>, _places array<int>"
_MEASURES = (
    "_row long, _left string, n_words long, word_chars long, n_symbols long, n_dup_lines long, "
    "n_repeat_words long, n_left_words long"
)


def repeat_words(hashes: np.ndarray, size: int = 3) -> int:
    """Words inside windows of ``size`` words that occur at least twice, the first time included."""
    if len(hashes) <= size:
        return 0
    _, where, count = np.unique(windows(hashes, size), return_inverse=True, return_counts=True)
    again = count[where] > 1
    covered = np.zeros(len(hashes), bool)
    for k in range(size):
        covered[k : k + len(again)] |= again
    return int(covered.sum())


def line_keys(keys: pa.Array, hosts: pa.Array, texts: pa.Array) -> pa.RecordBatch:
    """Hashes the lines that have a word, with their places among all lines of the text.

    Between documents lines are compared by their lower-cased words, so blanks don't matter.
    """
    data, offsets = flat(texts)
    found, line = words(data, offsets), lines(data, offsets)
    first = np.searchsorted(found.starts, line.starts)
    size = np.diff(first, append=len(found.starts))
    first, size, starts = first[size > 0], size[size > 0], line.starts[size > 0]
    place = np.arange(len(found.starts)) - np.repeat(first, size)
    normal = mix(np.add.reduceat(mix(found.hashes + place.astype(np.uint64)), first)) if len(first) else found.hashes
    lines_of = np.searchsorted(first, found.first).astype(np.int32)
    breaks = np.concatenate([[0], np.cumsum(data == 10)])
    places = breaks[starts] - np.repeat(breaks[offsets[:-1]], np.diff(lines_of))
    listed = [pa.ListArray.from_arrays(lines_of, x) for x in (normal.view(np.int64), places.astype(np.int32))]
    return pa.record_batch({"_row": keys, "_host": hosts, "_lines": listed[0], "_places": listed[1]})


def without_lines(text: str, places: list[int]) -> str:
    """The text's other lines in their order."""
    gone = set(places)
    return "\n".join(x for k, x in enumerate(text.split("\n")) if k not in gone)


def measure(keys: pa.Array, texts: pa.Array, gone: pa.Array) -> pa.RecordBatch:
    """Measures a batch of texts and takes out the lines at the places ``gone``.

    Lines equal an earlier line of the text by their exact bytes.
    """
    data, offsets = flat(texts)
    exact, line = words(data, offsets, fold=False), lines(data, offsets)
    upto = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    space = np.concatenate([[0], np.cumsum(IS_SPACE[data])])
    symbols = np.concatenate([[0], np.cumsum(_SYMBOL[data])])
    first = np.searchsorted(exact.starts, line.starts)
    full = np.diff(first, append=len(exact.starts)) > 0  # lines with a word
    first, same = first[full], line.hashes[full]
    lines_of = np.searchsorted(first, exact.first)
    per = lambda total: total[offsets[1:]] - total[offsets[:-1]]
    duplicate, repeated = [], []
    for a, b, c, d in zip(lines_of[:-1], lines_of[1:], exact.first[:-1], exact.first[1:], strict=True):
        duplicate.append(b - a - len(np.unique(same[a:b])) if b - a > 1 else 0)
        repeated.append(repeat_words(exact.hashes[c:d]))
    left = [x.as_py() if not y.is_valid else without_lines(x.as_py(), y.as_py()) for x, y in zip(texts, gone, strict=True)]
    left = pa.array(left, pa.string())
    return pa.record_batch(
        {
            "_row": keys,
            "_left": left,
            "n_words": np.diff(exact.first),
            "word_chars": per(upto) - per(space),
            "n_symbols": per(symbols),
            "n_dup_lines": np.array(duplicate, np.int64),
            "n_repeat_words": np.array(repeated, np.int64),
            "n_left_words": np.diff(words(*flat(left)).first),
        }
    )


def quality_rules(
    documents: DataFrame,
    store: str,
    host: str = "source",
    key: str = "doc_id",
    text: str = "text",
    max_documents: int = 10,
    min_words: int = 50,
    max_repeated: float = 0.5,
    min_left: float = 0.5,
) -> DataFrame:
    """Returns every text without its host's repeated lines, its measures, and whether to keep it.

    ``base_failed``: under ``min_words`` words, or more than ``max_repeated`` of
    them in three-word windows that occur twice or more in the text. Otherwise a
    document is kept if at least ``min_words`` words and ``min_left`` of all its
    words remain once the lines are gone that more than ``max_documents``
    documents of its host hold. The other lines stand in ``text`` in their order,
    and ``n_left_words`` counts their words; all other measures are of the whole
    text. ``store`` is a new folder on shared storage for the hashes of the lines.
    Null texts count as empty, a null host as a host of its own.
    """
    ship_library(documents.sparkSession)
    rows = documents.select(F.col(key).cast("long").alias(key), F.col(host).cast("string"), F.col(text))

    def in_parts(step: Callable[..., pa.RecordBatch]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
        return lambda batches: (step(*x.slice(at, 1000).columns) for x in batches for at in range(0, len(x), 1000))

    rows.mapInArrow(in_parts(line_keys), _LINES).write.parquet(store)
    pairs = F.explode(F.arrays_zip("_lines", "_places")).alias("_pair")
    lines = documents.sparkSession.read.parquet(store).select("_row", "_host", pairs).select(
        "_row", F.xxhash64("_host", "_pair._lines").alias("_line"), F.col("_pair._places").alias("_place")
    )
    lines = lines.groupBy("_row", "_line").agg(F.collect_list("_place").alias("_places"))
    common = lines.groupBy("_line").agg(F.count("*").alias("_n")).where(F.col("_n") > max_documents).select("_line")
    gone = lines.join(common, "_line").groupBy("_row").agg(F.flatten(F.collect_list("_places")).alias("_gone"))
    texts = rows.select(F.col(key).alias("_row"), F.col(text).alias("_text")).join(gone, "_row", "left")
    measured = texts.select("_row", "_text", "_gone").mapInArrow(in_parts(measure), _MEASURES)
    left = F.col("n_left_words")
    failed = (F.col("n_words") < min_words) | (F.col("n_repeat_words") > max_repeated * F.col("n_words"))
    kept = ~failed & (left >= min_words) & (left >= min_left * F.col("n_words"))
    return measured.select(
        F.col("_row").alias(key),
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        failed.alias("base_failed"),
        kept.alias("kept"),
        "n_left_words",
        F.col("_left").alias(text),
    )
