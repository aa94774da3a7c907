"""Similar texts by the Jaccard similarity of their word shingles.

Candidates come from prefix filtering under two global orders of the shingles.
Both put rare shingles first, by a sketch of their frequencies, and break ties by
a different hash. Of a set only so many leading shingles are indexed that two
similar sets must share one; a pair goes on only if it shares one under both
orders, and the full sets then decide. A parity map of each set, about one bit for
each shingle, tells at least how many shingles two sets don't share, so that texts
are moved only for sets that can still be similar enough.

The goal is the groups of linked texts, so equal sets are one node, named by its
least key, and no list of texts that share a shingle is turned into pairs. Its members are first compared
to one of them, the pivot, which links most groups of copies at once. Where the
members of a pivot still belong to different groups, those outside its largest
group are compared with all others in blocks, as matrices: first by parity maps,
then the texts that are left. Only the links found leave the task.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridcheck.operators.components import connected_components
from gridcheck.llm.hashing import flat, mix, windows, words
from gridcheck.llm.workers import ship_library
from gridcheck.session import shared_dir

SKETCH_BITS = 21  # cells of the frequency sketch, 4 bytes each
_PIECES = 16
BLOCK = 512  # texts that a task compares with as many others at a time


def shingle_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """The distinct shingle hashes of each text."""
    data, offsets = flat(texts)
    found = words(data, offsets)
    for a, b in zip(found.first[:-1], found.first[1:], strict=True):
        yield np.unique(windows(found.hashes[a:b], size))


def _cells(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> np.uint64(64 - SKETCH_BITS)).astype(np.int64)


def parity_map(shingles: np.ndarray) -> np.ndarray:
    """Whether an odd number of shingles falls on each bit; a power of two of 64-bit words."""
    width = 64
    while width < len(shingles):
        width *= 2
    odd = np.bincount((shingles & np.uint64(width - 1)).astype(np.int64), minlength=width) & 1
    return np.packbits(odd.astype(np.uint8), bitorder="little").view(np.int64)


def _may_link(left: tuple[str, str], right: tuple[str, str], percent: int) -> Column:
    """Whether two sets, given by their columns of size and parity map, can be similar enough.

    Maps of two widths are compared at the smaller one, to which the halves of the other fold.
    """
    (n, a), (m, b) = left, right
    differ = lambda x, y: F.zip_with(x, y, lambda p, q: p.bitwiseXOR(q))
    fold = lambda x, width: differ(F.slice(x, F.lit(1), width), F.slice(x, width + 1, width))
    count = lambda x: F.aggregate(x, F.lit(0), lambda total, word: total + F.bit_count(word))
    apart = (
        F.when(F.size(a) == F.size(b), count(differ(F.col(a), F.col(b))))
        .when(F.size(a) == 2 * F.size(b), count(differ(fold(F.col(a), F.size(b)), F.col(b))))
        .when(F.size(b) == 2 * F.size(a), count(differ(fold(F.col(b), F.size(a)), F.col(a))))
        .otherwise(0)
    )
    return apart * (100 + percent) <= (F.col(n) + F.col(m)) * (100 - percent)


def shingle_frequencies(documents: DataFrame, size: int) -> np.ndarray:
    """Counts the documents of all shingles in a fixed number of cells."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << SKETCH_BITS, np.uint32)
        for batch in batches:
            for at in range(0, len(batch), 1000):
                found = list(shingle_sets(batch.column(0).slice(at, 1000), size))
                total += np.bincount(_cells(np.concatenate(found)), minlength=len(total)).astype(np.uint32)
        parts = [zlib.compress(x.view(np.uint8).reshape(-1, 4).T.tobytes(), 1) for x in np.split(total, _PIECES)]
        yield pa.record_batch({"piece": pa.array(range(_PIECES), pa.int32()), "counts": pa.array(parts, pa.binary())})

    def add(groups: Iterator[pa.RecordBatch]) -> pa.Table:
        total, piece = np.zeros((1 << SKETCH_BITS) // _PIECES, np.uint64), 0
        for batch in groups:
            piece = batch.column(0)[0].as_py()
            for packed in batch.column(1).to_pylist():
                total += np.frombuffer(zlib.decompress(packed), np.uint8).reshape(4, -1).T.copy().view("<u4").ravel()
        capped = np.minimum(total, 2**32 - 1).astype("<u4").tobytes()
        return pa.table({"piece": pa.array([piece], pa.int32()), "counts": pa.array([capped], pa.binary())})

    counted = documents.select("text").mapInArrow(count, "piece int, counts binary")
    pieces = counted.groupBy("piece").applyInArrow(lambda table: add(table.to_batches()), "piece int, counts binary")
    found = sorted(pieces.collect())
    if not found:
        return np.zeros(1 << SKETCH_BITS, np.uint32)
    return np.frombuffer(b"".join(bytes(x["counts"]) for x in found), "<u4")


def _write_prefixes(documents: DataFrame, path: str, size: int, percent: int) -> None:
    """Writes the hash, size and parity map of each text's set and its leading shingles under both orders."""
    frequencies = documents.sparkSession.sparkContext.broadcast(shingle_frequencies(documents, size))

    def prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 1000):
                some, rows = batch.slice(at, 1000), []
                for own in shingle_sets(some.column(1), size):
                    # Two sets of the wanted similarity have at least this many shingles of each in common.
                    needed = -(-percent * len(own) // 100)
                    lead = len(own) - needed + 1 if len(own) else 0
                    often, second = frequencies.value[_cells(own)], mix(own)
                    whole = mix(np.add.reduce(mix(own), keepdims=True) + np.uint64(len(own)))
                    rows.append((
                        whole.view(np.int64)[0],
                        len(own),
                        own[np.lexsort((own, often))[:lead]].view(np.int64),
                        (second[np.lexsort((second, often))[:lead]] >> np.uint64(32)).astype(np.uint32).view(np.int32),
                        parity_map(own),
                    ))
                whole, count, first, other, parity = zip(*rows, strict=True)
                yield pa.record_batch({
                    "key": some.column(0),
                    "hash": pa.array(whole, pa.int64()),
                    "size": pa.array(count, pa.int64()),
                    "first": pa.array(first, pa.list_(pa.int64())),
                    "second": pa.array(other, pa.list_(pa.int32())),
                    "parity": pa.array(parity, pa.list_(pa.int64())),
                })

    kind = "key long, hash long, size long, first array<long>, second array<int>, parity array<long>"
    documents.mapInArrow(prefixes, kind).write.parquet(path)


def _texts_of(nodes: DataFrame, rows: DataFrame, path: str) -> DataFrame:
    """The texts of some nodes, which are listed in ``path``.

    Spark then knows how long the list is. It sends a short one to the texts, so that
    only those asked for are moved.
    """
    nodes.select("node").distinct().write.parquet(path)
    return nodes.sparkSession.read.parquet(path).join(rows.withColumnRenamed("key", "node"), "node")


def _verified(pairs: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """Keeps the pairs of nodes ``a`` and ``b`` whose full sets are similar enough."""

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 500):
                some = batch.slice(at, 500)
                sets = zip(shingle_sets(some.column(2), size), shingle_sets(some.column(3), size), strict=True)
                keep = []
                for left, right in sets:
                    common = len(left) + len(right) - len(np.union1d(left, right))
                    keep.append(100 * common >= percent * (len(left) + len(right) - common))
                yield some.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    left = texts.select(F.col("node").alias("a"), F.col("text").alias("left"))
    right = texts.select(F.col("node").alias("b"), F.col("text").alias("right"))
    both = pairs.join(left, "a").join(right, "b").select("a", "b", "left", "right")
    return both.mapInArrow(check, "a long, b long")


def common_shingles(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """The size of the intersection of every set on the left with every one on the right."""
    tokens, place = np.unique(np.concatenate([*left, *right]), return_inverse=True)
    ends = np.cumsum([len(x) for x in (*left, *right)])
    owner = np.repeat(np.arange(len(ends)), np.diff(ends, prepend=0))
    order = np.argsort(place, kind="stable")
    place, owner = place[order], owner[order]
    total = np.zeros((len(left), len(right)), np.float32)
    for at in range(0, len(tokens), 4096):
        a, b = np.searchsorted(place, (at, at + 4096))
        held = np.zeros((len(ends), min(4096, len(tokens) - at)), np.float32)
        held[owner[a:b], place[a:b] - at] = 1
        held = held[:, held.sum(0) > 1]
        total += held[: len(left)] @ held[len(left) :].T
    return total


def _differing(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """In how many bits every parity map on the left differs from every one on the right."""
    width = min(left.shape[1], right.shape[1])
    left, right = (np.bitwise_xor.reduce(x.reshape(len(x), -1, width), axis=1) for x in (left, right))
    total = np.full((len(left), len(right)), 32.0 * width, np.float32)
    for at in range(0, width, 64):
        signs = (1 - 2.0 * np.unpackbits(np.ascontiguousarray(x[:, at : at + 64]).view(np.uint8), axis=1) for x in (left, right))
        a, b = (x.astype(np.float32) for x in signs)
        total -= a @ b.T / 2
    return total


def able_to_link(table: pa.Table, percent: int) -> np.ndarray:
    """Marks the rows of a block that can be similar enough to one of another group on the other side.

    Two sets differ in as many shingles as their sizes do, and as their parity maps do.
    """
    sizes, groups, own = (table[x].to_numpy() for x in ("size", "group", "own"))
    maps = table["parity"].combine_chunks()
    width, words = np.diff(maps.offsets.to_numpy()), maps.flatten().to_numpy()
    start = np.cumsum(width) - width
    sides = [np.flatnonzero(own == table[x][0].as_py()) for x in ("first", "second")]
    able = np.zeros(len(table), bool)
    for a in np.unique(width[sides[0]]):
        for b in np.unique(width[sides[1]]):
            left, right = sides[0][width[sides[0]] == a], sides[1][width[sides[1]] == b]
            apart = _differing(words[start[left][:, None] + np.arange(a)], words[start[right][:, None] + np.arange(b)])
            both = sizes[left][:, None] + sizes[right][None, :]
            apart = np.maximum(apart, abs(sizes[left][:, None] - sizes[right][None, :]))
            near = (apart * (100 + percent) <= both * (100 - percent)) & (groups[left][:, None] != groups[right][None, :])
            able[left[near.any(1)]] = able[right[near.any(0)]] = True
    return able


def _linked_in_blocks(around: DataFrame, sets: DataFrame, rows: DataFrame, store: str, size: int, percent: int) -> DataFrame:
    """Links between members ``node`` of one pivot ``other`` that are in different groups so far.

    Members of a pivot's largest group are compared only with those outside it.
    """

    def screen(table: pa.Table) -> pa.Table:
        return table.filter(pa.array(able_to_link(table, percent))).select(["other", "first", "second", "own", "node", "group"])

    def compare(table: pa.Table) -> pa.Table:
        sets = list(shingle_sets(table["text"].combine_chunks(), size))
        nodes, groups, own = (table[x].to_numpy() for x in ("node", "group", "own"))
        first = np.flatnonzero(own == table["first"][0].as_py())
        second = np.flatnonzero(own == table["second"][0].as_py())
        if not len(first) or not len(second):
            return pa.table({"a": pa.array([], pa.int64()), "b": pa.array([], pa.int64())})
        common = common_shingles([sets[i] for i in first], [sets[i] for i in second])
        count = np.array([len(x) for x in sets])
        either = count[first][:, None] + count[second][None, :] - common
        linked = (100 * common >= percent * either) & (groups[first][:, None] != groups[second][None, :])
        left, right = np.nonzero(linked)
        left, right = nodes[first[left]], nodes[second[right]]
        return pa.table({"a": np.minimum(left, right), "b": np.maximum(left, right)})

    of = around.groupBy("other", "group").agg(F.count("*").alias("n")).groupBy("other")
    of = of.agg(F.sum("n").alias("members"), F.max(F.struct("n", "group")).alias("main")).where("members > 2 and members > main.n")
    blocks = lambda n: F.ceil(n / BLOCK).cast("int")
    outside, inside = blocks(F.col("members") - F.col("main.n")), blocks(F.col("main.n"))
    of = of.select("other", F.col("main.group").alias("main"), outside.alias("outside"), inside.alias("inside"))
    main, place = F.col("group") == F.col("main"), lambda n: F.pmod(F.xxhash64("node"), F.col(n)).cast("int")
    placed = around.join(of, "other").withColumn("own", F.when(main, F.col("outside") + place("inside")).otherwise(place("outside")))
    last = F.when(main, F.col("outside")).otherwise(F.col("outside") + F.col("inside")) - 1
    placed = placed.withColumn("with", F.explode(F.sequence(F.lit(0), last)))
    placed = placed.select("other", "node", "group", "own", F.least("own", "with").alias("first"), F.greatest("own", "with").alias("second"))
    kind = "other long, first int, second int, own int, node long, group long"
    left = placed.join(sets.select("node", "size", "parity"), "node").groupBy("other", "first", "second").applyInArrow(screen, kind)
    left.write.parquet(f"{store}/able")
    left = around.sparkSession.read.parquet(f"{store}/able")
    left = left.join(_texts_of(left, rows, f"{store}/able_nodes"), "node")
    return left.groupBy("other", "first", "second").applyInArrow(compare, "a long, b long").distinct()


def similar_texts(
    documents: DataFrame, store: str, size: int = 5, percent: int = 80, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Groups texts that are linked by a Jaccard similarity of at least ``percent`` / 100.

    Returns ``key``, ``n_shingles`` and ``component_id``, the smallest key that
    links lead to. A text of fewer than ``size`` words is one shingle; one without
    words has none and links with nothing, as do rows without a key. ``store`` is
    a new folder on shared storage.
    """
    spark = documents.sparkSession
    ship_library(spark)
    shared_dir(spark)
    rows = documents.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text")).where("key is not null")
    _write_prefixes(rows, f"{store}/prefixes", size, percent)
    indexed = spark.read.parquet(f"{store}/prefixes")
    nodes = indexed.where("size > 0").groupBy("hash").agg(F.min("key").alias("node"))
    sets = indexed.withColumnRenamed("key", "node")
    lists = sets.join(nodes.select("node"), "node", "left_semi").select("node", "size", F.explode("first").alias("shingle"))
    shared = lists.withColumn("n", F.count("*").over(Window.partitionBy("shingle"))).where("n > 1").drop("n")
    shared.write.parquet(f"{store}/shared")
    shared = spark.read.parquet(f"{store}/shared")
    # The text that others were copied from has no leading shingle of its own, so it shares the most.
    central = shared.groupBy("node").agg((F.count("*") / F.max("size")).alias("central"))
    pivot = F.max(F.struct("central", "node", "size")).over(Window.partitionBy("shingle"))
    met = shared.join(central, "node").select("node", "size", pivot.alias("pivot")).distinct()
    met = met.select("node", "size", F.col("pivot.node").alias("other"), F.col("pivot.size").alias("other_size")).checkpoint()
    near = F.least("size", "other_size") * 100 >= F.greatest("size", "other_size") * percent

    def candidates(found: DataFrame) -> DataFrame:
        """Pairs that can be similar enough and also share a leading shingle under the second order."""
        ordered = found.where(near).where("node <> other").select(F.least("node", "other").alias("a"), F.greatest("node", "other").alias("b"))
        left, right = (sets.select("node", "size", "parity").toDF(*x) for x in (("a", "n", "left"), ("b", "m", "right")))
        able = ordered.distinct().join(left, "a").join(right, "b").where(_may_link(("n", "left"), ("m", "right"), percent)).select("a", "b")
        left, right = sets.select("node", "second").toDF("a", "left"), sets.select("node", "second").toDF("b", "right")
        return able.join(left, "a").join(right, "b").where(F.arrays_overlap("left", "right")).select("a", "b")

    pairs = candidates(met).checkpoint()
    ends = pairs.select(F.explode(F.array("a", "b")).alias("node"))
    links = _verified(pairs, _texts_of(ends, rows, f"{store}/pair_nodes"), size, percent).checkpoint()
    groups = connected_components(links).toDF("node", "group")
    around = met.select("other", "node").join(groups, "node", "left").withColumn("group", F.coalesce("group", "node"))
    links = links.union(_linked_in_blocks(around, sets, rows, store, size, percent)).checkpoint()
    groups = connected_components(links).toDF("node", "group")
    # A group goes by its least node, and a node by its least key.
    least = nodes.join(groups, "node", "left").select("hash", F.coalesce("group", "node").alias("least"))
    placed = indexed.select("key", "hash", "size").join(least, "hash", "left")
    component = F.when(F.col("size") > 0, F.col("least")).otherwise(F.col("key"))
    return placed.select(
        F.col("key").alias(key), F.col("size").alias("n_shingles"), component.alias("component_id")
    )
