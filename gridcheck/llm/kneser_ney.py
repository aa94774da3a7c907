"""An interpolated modified Kneser-Ney model of word runs, counted and applied in Spark.

Words are 56-bit hashes. Tasks sum the runs of ``order`` words of their texts, and the
sums meet by ranges of the context, which is all words of a run but the last. Each range
becomes a file of sorted arrays: the contexts, and within each context its followers with
their counts. Without its first word, each distinct run then counts once for the next
shorter runs, which meet in the same way, down to single words. To score texts, workers
memory-map the files and search them; no worker loads the model.
"""

from __future__ import annotations

import glob
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcheck.llm.blobs import read_blobs, write_blobs
from gridcheck.llm.hashing import flat, mix, words
from gridcheck.llm.workers import ship_library

_MASK = np.uint64(2**56 - 1)
START, END = np.uint64(1), np.uint64(2)  # hashes of words don't take these values in practice
_FLUSH = 4_000_000  # tokens that a task sums at a time
RANGE_BYTES = 24 << 20  # text per range of the model
_MANY = 255  # counts from here on are listed apart, as a run's count takes one byte
_HEAD = 8


def tokens(texts: pa.Array, order: int = 2) -> tuple[list[np.ndarray], np.ndarray]:
    """Each text's words and an end, with the ``order`` - 1 tokens before each, nearest first; and where each text begins."""
    found = words(*flat(texts))
    grams = [np.insert(np.maximum(found.hashes & _MASK, np.uint64(3)), found.first[1:], END)]
    first = found.first[:-1] + np.arange(len(texts))
    while len(grams) < order:
        grams.append(np.roll(grams[-1], 1))
        grams[-1][first] = START
    return grams, first


def context(before: list[np.ndarray]) -> np.ndarray:
    """The hashes of contexts given by their words, nearest first; a single word's is its own."""
    out = before[0]
    for word in before[1:]:
        out = mix(out * np.uint64(0x9E3779B97F4A7C15) + word) & _MASK
    return out


def _sum_grams(grams: list[np.ndarray], *values: np.ndarray) -> tuple[np.ndarray, list[np.ndarray], list[np.ndarray]]:
    """Sorts runs of words by context and last word and sums the values of equal ones.

    Returns what they are dealt by, which is the context or else the only word, the runs and the sums.
    """
    left = context(grams[1:] or grams)
    if not len(left):
        return left, grams, list(values)
    order = np.lexsort((grams[0], left)) if len(grams) > 1 else np.argsort(left)
    left, right = left[order], grams[0][order]
    new = np.flatnonzero(np.concatenate([[True], (left[1:] != left[:-1]) | (right[1:] != right[:-1])]))
    return left[new], [x[order[new]] for x in grams], [np.add.reduceat(x[order], new) for x in values]


def _pack(hashes: np.ndarray) -> bytes:
    return hashes.view(np.uint8).reshape(-1, 8)[:, :7].tobytes()


def _unpack(data: bytes) -> np.ndarray:
    out = np.zeros((len(data) // 7, 8), np.uint8)
    out[:, :7] = np.frombuffer(data, np.uint8).reshape(-1, 7)
    return out.view(np.uint64).ravel()


def _numbers(values: np.ndarray) -> bytes:
    return zlib.compress(values.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes(), 1)


def _from_numbers(data: bytes) -> np.ndarray:
    return np.frombuffer(zlib.decompress(data), np.uint8).reshape(4, -1).T.copy().view("<u4").ravel().astype(np.int64)


def _cuts(keys: np.ndarray, ranges: int) -> np.ndarray:
    """Where the equal ranges of the hash space begin in sorted keys."""
    bounds = np.array([(k << 56) // ranges for k in range(ranges)], np.uint64)
    return np.append(np.searchsorted(keys, bounds), len(keys))


def _encode(grams: list[np.ndarray], values: list[np.ndarray]) -> bytes:
    """Packs runs of words, each place with a list of its distinct words, and their two values."""
    parts = []
    for word in grams:
        distinct, at = np.unique(word, return_inverse=True)
        parts += [_pack(distinct), _numbers(at)]
    parts += [_numbers(x) for x in values]
    return np.array([len(parts), *map(len, parts)], "<i8").tobytes() + b"".join(parts)


def _decode(data: bytes) -> tuple[list[np.ndarray], list[np.ndarray]]:
    count = int(np.frombuffer(data, "<i8", 1)[0])
    ends = np.cumsum(np.frombuffer(data, "<i8", count + 1, 0)[1:]) + 8 * (count + 1)
    parts = [data[a:b] for a, b in zip([8 * (count + 1), *ends], ends, strict=False)]
    grams = [_unpack(parts[k])[_from_numbers(parts[k + 1])] for k in range(0, count - 2, 2)]
    return grams, [_from_numbers(x) for x in parts[-2:]]


def _gather(table: pa.Table) -> tuple[np.ndarray, list[np.ndarray], list[np.ndarray]]:
    """Sums all runs of one range."""
    grams, values = zip(*[_decode(x.as_py()) for x in table["grams"]], strict=True)
    return _sum_grams([np.concatenate(x) for x in zip(*grams, strict=True)], *[np.concatenate(x) for x in zip(*values, strict=True)])


def _deal(left: np.ndarray, grams: list[np.ndarray], values: list[np.ndarray], ranges: int) -> pa.RecordBatch:
    """Sorted runs as one row for each range."""
    cuts = _cuts(left, ranges)
    rows = [_encode([x[a:b] for x in grams], [x[a:b] for x in values]) for a, b in zip(cuts, cuts[1:], strict=False)]
    return pa.record_batch({"range": np.arange(ranges), "grams": pa.array(rows, pa.binary())})


def _count(batches: Iterator[pa.RecordBatch], ranges: int, order: int) -> Iterator[pa.RecordBatch]:
    """Sums the runs of a task and deals them to the ranges of their contexts."""
    held, size = [], 0

    def flush() -> pa.RecordBatch:
        left, grams, (count,) = _sum_grams([np.concatenate(x) for x in zip(*held, strict=True)], np.ones(size, np.int64))
        return _deal(left, grams, [count, count], ranges)

    for batch in batches:
        for at in range(0, len(batch), 1000):
            held.append(tokens(batch.column(0).slice(at, 1000), order)[0])
            size += len(held[-1][0])
            if size >= _FLUSH:
                yield flush()
                held, size = [], 0
    if held:
        yield flush()


def _merge(table: pa.Table) -> pa.Table:
    """One range of the model as a file: header, contexts and followers, then the next shorter runs."""
    left, grams, (count, uses) = _gather(table)
    prints = (grams[0] >> np.uint64(24)).astype("<u4")
    contexts, start = np.unique(left, return_index=True)
    sums = [np.add.reduceat(x, start) if len(start) else start for x in (count, (count == 1) * 1, (count == 2) * 1)]
    several, many = np.flatnonzero(sums[0] > 1), np.flatnonzero(count >= _MANY)
    head = [len(contexts), len(count), *(int((count == k).sum()) for k in (1, 2, 3, 4)), len(several), len(many)]
    numbers = [np.append(start, len(left)), several, *(x[several] for x in sums), many, count[many], prints]
    body = [contexts, *(x.astype("<u4") for x in numbers), np.minimum(count, _MANY).astype(np.uint8)]
    shorter = _sum_grams(grams[:-1], np.ones_like(count), uses)[1:]
    blob = b"".join([np.array(head, "<i8").tobytes(), *(x.tobytes() for x in body), _encode(*shorter)])
    return pa.table({"range": table["range"][:1], "blob": pa.array([blob], pa.binary())})


class Range(NamedTuple):
    """The arrays of one file of the model, and its raw tail.

    Sums are kept of the contexts listed in ``several``; all others have one follower, seen once.
    """

    contexts: np.ndarray
    start: np.ndarray
    several: np.ndarray
    total: np.ndarray
    ones: np.ndarray
    twos: np.ndarray
    many: np.ndarray
    many_counts: np.ndarray
    prints: np.ndarray
    counts: np.ndarray
    head: np.ndarray
    tail: np.ndarray


def _open(data: np.ndarray) -> Range:
    head = data[: 8 * _HEAD].view("<i8")
    at, out = 8 * _HEAD, []
    n, runs, several, many = (int(head[k]) for k in (0, 1, 6, 7))
    sizes = [("<u8", n), *(("<u4", x) for x in (n + 1, several, several, several, several, many, many, runs)), ("u1", runs)]
    for kind, size in sizes:
        width = np.dtype(kind).itemsize * size
        out.append(data[at : at + width].view(kind))
        at += width
    return Range(*out, head, data[at:-1])


def _shorter(batches: Iterator[pa.RecordBatch], ranges: int) -> Iterator[pa.RecordBatch]:
    """Deals the next shorter runs of each file to the ranges of their own contexts."""
    for batch in batches:
        for content in batch.column(0):
            grams, values = _decode(_open(np.frombuffer(content.as_buffer(), np.uint8)).tail.tobytes())
            yield _deal(context(grams[1:] or grams), grams, values, ranges)


def _merge_words(table: pa.Table) -> pa.Table:
    """One range of words as a file of sorted hashes with their counts and numbers of contexts."""
    word, _, (contexts, count) = _gather(table)
    levels = [int((contexts == k).sum()) for k in (1, 2, 3, 4)]
    head = np.array([len(word), count.sum(), contexts.sum(), *levels], "<i8")
    blob = b"".join([head.tobytes(), word.tobytes(), count.astype("<i8").tobytes(), contexts.astype("<i8").tobytes()])
    return pa.table({"range": table["range"][:1], "blob": pa.array([blob], pa.binary())})


def train(documents: DataFrame, store: str, text: str = "text", order: int = 3) -> str:
    """Counts runs of up to ``order`` words, two at least, and writes the model below ``store``, a new folder on shared storage."""
    if order < 2:
        raise ValueError("order must be 2 or more")
    spark = documents.sparkSession
    ship_library(spark)
    rows = documents.select(F.coalesce(F.col(text), F.lit("")).alias("text"))
    ranges = max(1, -(-(rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // RANGE_BYTES))
    kind = "range long, grams binary"
    counted = rows.mapInArrow(lambda x: _count(x, ranges, order), kind)
    for size in range(order, 1, -1):
        write_blobs(counted.groupBy("range").applyInArrow(_merge, "range long, blob binary"), f"{store}/runs{size}", "\n", by="range")
        files = read_blobs(spark, f"{store}/runs{size}").select("content")
        counted = files.mapInArrow(lambda x: _shorter(x, ranges), kind)
    write_blobs(counted.groupBy("range").applyInArrow(_merge_words, "range long, blob binary"), f"{store}/words", "\n", by="range")
    return store


def _discounts(n: np.ndarray) -> np.ndarray:
    """Discounts of counts 0, 1, 2 and 3 or more from the numbers of counts 1 to 4."""
    n = np.maximum(n.astype(float), 1)
    y = n[0] / (n[0] + 2 * n[1])
    raw = [k - (k + 1) * y * n[k] / n[k - 1] for k in (1, 2, 3)]
    return np.array([0, *(min(max(x, 0.05), k - 0.05) for k, x in enumerate(raw, 1))])


class Model:
    """The memory-mapped files of a model."""

    def __init__(self, folder: str):
        order = lambda name: sorted(glob.glob(f"{folder}/{name}/range=*/part-*"), key=lambda x: int(x.split("range=")[1].split("/")[0]))
        self.runs, self.high = {}, {}
        for size in sorted(int(x.rsplit("runs", 1)[1]) for x in glob.glob(f"{folder}/runs*")):
            self.runs[size] = [_open(np.memmap(x, np.uint8, "r")) for x in order(f"runs{size}")]
            self.high[size] = _discounts(np.sum([x.head[2:6] for x in self.runs[size]] or [np.zeros(4)], 0))
        self.words, heads = [], []
        for file in order("words"):
            data = np.memmap(file, np.uint8, "r")[:-1].view("<i8")
            heads.append(data[:7])
            n = int(data[0])
            self.words.append((data[7 : 7 + n].view("<u8"), data[7 + n : 7 + 2 * n], data[7 + 2 * n :]))
        total = np.sum(heads, 0) if heads else np.zeros(7, np.int64)
        self.vocabulary, self.tokens, self.types = (int(x) for x in total[:3])
        self.low = _discounts(total[3:7])
        spread = total[3:6] @ self.low[1:] + (self.vocabulary - total[3:6].sum()) * self.low[3]
        self.floor = (spread / self.types if self.types else 1.0) / (self.vocabulary + 1)

    def look_up(self, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Counts of sorted words, and their numbers of distinct contexts."""
        count, contexts = np.zeros(len(word), np.int64), np.zeros(len(word), np.int64)
        cuts = _cuts(word, max(1, len(self.words)))
        for (known, counts, kinds), a, b in zip(self.words, cuts, cuts[1:], strict=False):
            if a < b and len(known):
                at = np.minimum(np.searchsorted(known, word[a:b]), len(known) - 1)
                same = known[at] == word[a:b]
                count[a:b], contexts[a:b] = counts[at] * same, kinds[at] * same
        return count, contexts

    def probability(self, before: np.ndarray, word: np.ndarray, lower: np.ndarray, size: int = 2) -> np.ndarray:
        """Interpolates runs of ``size`` words, sorted by their context, with the lower order's probabilities."""
        out, high_of = lower.copy(), self.high[size]
        cuts = _cuts(before, max(1, len(self.runs[size])))
        for part, a, b in zip(self.runs[size], cuts, cuts[1:], strict=False):
            if a == b or not len(part.contexts):
                continue
            at = np.minimum(np.searchsorted(part.contexts, before[a:b]), len(part.contexts) - 1)
            own = np.flatnonzero(part.contexts[at] == before[a:b])
            at = at[own]
            low, high = part.start[at].astype(np.int64), part.start[at + 1].astype(np.int64)
            kinds, end, wanted = high - low, high.copy(), (word[a:b][own] >> np.uint64(24)).astype(np.uint32)
            todo = np.arange(len(own))
            while len(todo):
                middle = (low[todo] + high[todo]) // 2
                less = part.prints[middle] < wanted[todo]
                low[todo[less]], high[todo[~less]] = middle[less] + 1, middle[~less]
                todo = todo[low[todo] < high[todo]]
            place = np.minimum(low, len(part.prints) - 1)
            found = (low < end) & (part.prints[place] == wanted)
            count = part.counts[place].astype(np.int64)
            large = np.flatnonzero(count == _MANY)
            count[large] = part.many_counts[np.searchsorted(part.many, place[large])]
            count *= found
            total, ones, twos = np.ones(len(own)), np.ones(len(own)), np.zeros(len(own))
            if len(part.several):
                listed = np.minimum(np.searchsorted(part.several, at), len(part.several) - 1)
                more = part.several[listed] == at
                for sums, values in ((total, part.total), (ones, part.ones), (twos, part.twos)):
                    sums[more] = values[listed[more]]
            share = ones * high_of[1] + twos * high_of[2] + (kinds - ones - twos) * high_of[3]
            held = np.maximum(count - high_of[np.minimum(count, 3)], 0)
            out[a + own] = (held + share * lower[a + own]) / total
        return out

    def score(self, texts: pa.Array) -> dict[str, np.ndarray]:
        """Per text: tokens, known tokens, and the log10 probabilities by word counts and by the model."""
        grams, first = tokens(texts, max(self.runs, default=1))
        word = grams[0]
        unique, where = np.unique(word, return_inverse=True)
        count, contexts = self.look_up(unique)
        base = np.log10((count + 0.1) / (self.tokens + 0.1 * (self.vocabulary + 1)))
        lower = np.maximum(contexts - self.low[np.minimum(contexts, 3)], 0) / max(self.types, 1) + self.floor
        full = lower[where]
        for size in self.runs:
            before = context(grams[1:size])
            order = np.lexsort((word, before))
            full[order] = self.probability(before[order], word[order], full[order], size)
        add = lambda x: np.add.reduceat(x, first)
        return {
            "n_tokens": np.diff(first, append=len(word)),
            "n_known": add((count[where] > 0).astype(np.int64)),
            "train_tokens": np.full(len(first), self.tokens),
            "base_score": add(base[where]),
            "score": add(np.log10(full)),
        }


_MODELS: dict[str, Model] = {}


def _worker_folder(spark: SparkSession, store: str) -> tuple[str, bool]:
    """The model's path on the workers, and whether Spark has to bring the files there."""
    scheme, colon, path = store.partition(":")
    if not colon or scheme == "file":
        return (path if colon else store).replace("//", "/"), False
    spark.sparkContext.addFile(store, recursive=True)
    return store.rstrip("/").rsplit("/", 1)[1], True


def score(documents: DataFrame, store: str, key: str = "doc_id", text: str = "text", extra: dict[str, Column] | None = None) -> DataFrame:
    """Scores every whole text with the model below ``store``.

    Returns ``key``, the ``extra`` columns, ``n_tokens`` (words and an end),
    ``n_known``, ``train_tokens``, ``base_score`` and ``score``, both log10
    probabilities. A null text counts as empty and has its end alone.
    """
    spark = documents.sparkSession
    ship_library(spark)
    folder, brought = _worker_folder(spark, store)
    kind = "n_tokens long, n_known long, train_tokens long, base_score double, score double"

    def apply(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        path = SparkFiles.get(folder) if brought else folder
        if path not in _MODELS:
            _MODELS.clear()
            _MODELS[path] = Model(path)
        for column in columns:
            parts = [_MODELS[path].score(column.slice(at, 1000)) for at in range(0, len(column), 1000)]
            whole = {name: np.concatenate([x[name] for x in parts]) for name in parts[0]} if parts else {}
            yield pa.StructArray.from_arrays([pa.array(x) for x in whole.values()], list(whole))

    apply.__annotations__ = {"columns": Iterator[pa.Array], "return": Iterator[pa.Array]}
    scored = documents.select(key, *[c.alias(n) for n, c in (extra or {}).items()], F.arrow_udf(apply, kind)(F.col(text)).alias("_s"))
    return scored.select(key, *(extra or {}), "_s.*")
