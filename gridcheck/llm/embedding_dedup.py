"""Near-duplicate vectors by the set of their nearest reference points.

A bounded sample of far-apart vectors serves as pivots. Each vector is described
by its nearest pivots, in no order; vectors that share at least three of them meet in the
posting list of such a triple, where their cosine decides. Only vectors of one
length are compared; those of rarer lengths have fixed random pivots. Lists are cut into
blocks that are compared pair by pair, so no task holds a whole list, and of each
block only counts and a spanning set of links are passed on, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcheck.operators.components import connected_components
from gridcheck.llm.rows import hashed_sample
from gridcheck.llm.workers import ship_library
from gridcheck.session import shared_dir

PIVOTS = 128
NEAREST = 6  # pivots that describe a vector
SHARED = 3  # of which near vectors have so many in common
PIVOT_SAMPLE = 4096  # vectors that the pivots are chosen from
BLOCK = 2048
SHORT = 32  # lists up to this length are compared together
LIST = ["group", "triple", "first", "second"]


def choose_pivots(vectors: np.ndarray, count: int) -> np.ndarray:
    """Picks unit vectors far from each other, each time the one farthest from those picked."""
    picked = [0]
    nearest = vectors @ vectors[0]
    while len(picked) < min(count, len(vectors)):
        picked.append(int(np.argmin(nearest)))
        nearest = np.maximum(nearest, vectors @ vectors[picked[-1]])
    return vectors[picked]


def nearest_pivots(rows: np.ndarray, pivots: np.ndarray, nearest: int) -> np.ndarray:
    """The numbers of each row's nearest pivots, in ascending order.

    Rows of another length than the pivots get as many random ones, always the same.
    """
    if rows.shape[1] != pivots.shape[1]:
        pivots = np.random.default_rng(rows.shape[1]).normal(size=(len(pivots), rows.shape[1]))
        pivots /= np.linalg.norm(pivots, axis=1, keepdims=True)
    return np.sort(np.argsort(-(rows @ pivots.T), axis=1, kind="stable")[:, :nearest], axis=1)


def _local_roots(count: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The least linked position of each position."""
    label = np.arange(count)
    while True:
        following = label.copy()
        np.minimum.at(following, left, label[right])
        np.minimum.at(following, right, label[left])
        following = following[following]
        if (following == label).all():
            return label
        label = following


def _listed_pairs(start: np.ndarray, vectors: np.ndarray, threshold: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of rows of one list whose cosine is at least ``threshold``; lists begin at the rows ``start``."""
    size = np.diff(np.append(start, len(vectors)))
    for begin, rows in zip(start[size > SHORT], size[size > SHORT]):
        inside = vectors[begin : begin + rows]
        for at in range(0, rows, 256):
            left, right = np.nonzero(inside[at : at + 256] @ inside[at:].T >= threshold)
            yield left[left < right] + begin + at, right[left < right] + begin + at
    # All short lists at once: each row with the one that follows it by 1, 2, ... places.
    left = np.repeat(np.where(size > SHORT, 0, size), size)
    left = np.nonzero(left)[0]
    end = np.repeat(start + size, size)
    for step in range(1, SHORT):
        left = left[left + step < end[left]]
        near = np.einsum("ij,ij->i", vectors[left], vectors[left + step]) >= threshold
        yield left[near], left[near] + step


def _starts(table: pa.Table) -> np.ndarray:
    """The first row of each list in a table sorted by list."""
    other = np.zeros(len(table) - 1, bool)
    for name in LIST:
        column = table[name].combine_chunks()
        other |= pc.not_equal(column[1:], column[:-1]).to_numpy(zero_copy_only=False)
    return np.append(0, np.nonzero(other)[0] + 1)


def compare(table: pa.Table, threshold: float, shared: int) -> pa.RecordBatch:
    """Links within whole lists, or between the two blocks ``side`` 0 and 1 of a list.

    A pair that meets in several lists is counted only in the first that it shares.
    Returns each linked vector with its count and a smaller linked vector.
    """
    vectors = table["vector"].combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    vectors = vectors.reshape(len(table), -1)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    near = table["near"].combine_chunks().flatten().to_numpy().reshape(len(table), -1)
    last, side = table["last"].to_numpy(), table["side"].to_numpy()
    across = table["first"].to_numpy() != table["second"].to_numpy()
    keys, place = np.unique(table["key"].to_numpy(), return_inverse=True)
    counts, root, every = np.zeros(len(keys), np.int64), np.arange(len(keys)), np.arange(len(keys))
    waiting, held = [], 0
    for left, right in _listed_pairs(_starts(table), vectors, threshold):
        apart = ~across[left] | (side[left] != side[right])
        left, right = left[apart], right[apart]
        for part in range(0, len(left), 100_000):
            a, b = left[part : part + 100_000], right[part : part + 100_000]
            common = (near[a][:, :, None] == near[b][:, None, :]).any(2)
            first = (common & (near[a] <= last[a][:, None])).sum(1) == shared
            counts += np.bincount(place[a[first]], minlength=len(keys)) + np.bincount(place[b[first]], minlength=len(keys))
        waiting.append(np.stack([place[left], place[right]]))
        held += len(left)
        if held > 1_000_000:
            root = _local_roots(len(keys), *np.concatenate([*waiting, np.stack([every, root])], axis=1))
            waiting, held = [], 0
    root = _local_roots(len(keys), *np.concatenate([*waiting, np.stack([every, root])], axis=1))
    linked = (counts > 0) | (root != every)
    return pa.record_batch({"key": keys[linked], "n": counts[linked], "root": keys[root[linked]]})


def _compare_lengths(table: pa.Table, threshold: float, shared: int) -> Iterator[pa.RecordBatch]:
    """Compares the lists of each vector length apart; all vectors of a list have one length."""
    length = pc.list_value_length(table["vector"]).to_numpy()
    for own in np.unique(length):
        yield compare(table.filter(pa.array(length == own)), threshold, shared)


def compare_sorted(batches: Iterator[pa.RecordBatch], threshold: float, shared: int) -> Iterator[pa.RecordBatch]:
    """Compares many lists at a time; a list that a batch cuts off waits for its other rows."""
    rest = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        table = table if rest is None else pa.concat_tables([rest, table])
        if len(table):
            cut = int(_starts(table)[-1])
            if cut:
                yield from _compare_lengths(table[:cut], threshold, shared)
            rest = table[cut:]
    if rest is not None:
        yield from _compare_lengths(rest, threshold, shared)


def near_vectors(
    vectors: DataFrame, threshold: float = 0.98, key: str = "vec_id", vector: str = "embedding", group: str = "label"
) -> DataFrame:
    """Returns ``key``, ``n_links``, ``component_id`` and ``kept`` for every row.

    Two rows link when their groups and lengths are equal and their cosine is at
    least ``threshold``. Rows with a null group, and vectors that are null, zero or
    hold null or non-finite parts, link with nothing.
    Keys must be unique. Links are missed only where two near vectors share fewer
    than three of their nearest pivots.
    """
    ship_library(vectors.sparkSession)
    shared_dir(vectors.sparkSession)
    whole = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = vectors.where(F.col(group).isNotNull() & whole & F.exists(vector, lambda x: x != 0))
    size = usable.groupBy(F.size(vector).alias("n")).count().orderBy(F.desc("count"), "n").first()
    alone = vectors.select(key)
    if size is None:
        return alone.select(key, F.lit(0).cast("long").alias("n_links"), F.col(key).alias("component_id"), F.lit(True).alias("kept"))
    # Rows meet only within a group and a length.
    meeting = F.concat_ws(" ", F.size(vector).cast("string"), F.col(group).cast("string"))
    usable = usable.select(F.col(key).alias("key"), meeting.alias("group"), F.col(vector).alias("vector"))
    sample = hashed_sample(usable.where(F.size("vector") == size["n"]), "key", PIVOT_SAMPLE).select("vector").collect()
    sample = np.array([x["vector"] for x in sample], np.float64)
    pivots = choose_pivots(sample / np.linalg.norm(sample, axis=1, keepdims=True), PIVOTS)
    nearest = min(NEAREST, len(pivots))
    shared = min(SHARED, nearest)

    def describe(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            length, near = pc.list_value_length(column).to_numpy(), np.zeros((len(column), nearest), np.int32)
            for size in np.unique(length):
                rows = column.filter(pa.array(length == size)).flatten().to_numpy().astype(np.float64)
                near[length == size] = nearest_pivots(rows.reshape(-1, size), pivots, nearest)
            yield pa.array(list(near), pa.list_(pa.int32()))

    describe.__annotations__ = {"columns": Iterator[pa.Array], "return": Iterator[pa.Array]}
    described = usable.withColumn("near", F.arrow_udf(describe, "array<int>")("vector"))
    of = F.array(*[F.array(*[F.col("near")[i] for i in places]) for places in combinations(range(nearest), shared)])
    lists = described.select("key", "group", F.explode(of).alias("triple"))
    full = lists.groupBy("group", "triple").agg(F.count("*").alias("n")).where("n > 1")
    blocks = F.ceil(F.col("n") / BLOCK).cast("int")
    own = F.pmod(F.xxhash64("key"), F.col("blocks")).cast("int")
    placed = lists.join(full, ["group", "triple"]).withColumn("blocks", blocks).withColumn("own", own)
    placed = placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    placed = placed.select(
        "key", "group", "triple", F.least("own", "other").alias("first"), F.greatest("own", "other").alias("second"),
        (F.col("own") > F.col("other")).cast("int").alias("side"),
    )
    meeting = placed.join(described.drop("group"), "key")
    meeting = meeting.withColumn("last", F.element_at("triple", -1)).withColumn("triple", F.concat_ws(" ", F.col("triple").cast("array<string>")))
    found = meeting.repartition(*LIST).sortWithinPartitions(*LIST).mapInArrow(
        lambda batches: compare_sorted(batches, threshold, shared), "key long, n long, root long"
    )
    found = found.checkpoint()
    links = found.groupBy("key").agg(F.sum("n").alias("n_links"))
    least = connected_components(found.where("key <> root").select("key", "root"))
    joined = alone.join(links.withColumnRenamed("key", key), key, "left").join(least.withColumnRenamed("a", key), key, "left")
    component = F.coalesce("b", F.col(key))
    return joined.select(
        key, F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"), (F.col(key) == component).alias("kept")
    )
