"""Hard negatives by threshold joins on an inverted index with norm bounds.

All rows are dealt to blocks, and every anchor visits every block. A block indexes
its rows for a high threshold first: of a row only those leading components are
listed that the norm of the remaining ones can't make up for. Scores add up along
the lists, rows that can't reach the threshold any more are pruned by their
remaining norm, and the rest is computed exactly. While an anchor's windows aren't
full, the threshold is lowered and the lists grow. The best rows of each window in
each block then meet in one small ranking.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridcheck.llm.workers import ship_library

BLOCK_ROWS = 32_768
STEP = 8  # components whose lists are read together
LEVELS = (0.85, 0.7, 0.55, 0.4, 0.3, 0.2, 0.1, 0.0, -np.inf)  # thresholds as shares of the highest possible score
ANCHORS = 64  # anchors compared with a block at a time


class Block(NamedTuple):
    """Rows of a block: keys, group codes, components by falling weight, and norms of what follows each step."""

    keys: np.ndarray
    groups: np.ndarray
    parts: np.ndarray
    norms: np.ndarray
    order: np.ndarray


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    """Vectors as rows of ``width`` components; missing ones count as zero."""
    sizes = column.value_lengths().to_numpy()
    out = np.zeros((len(sizes), width))
    out[np.arange(width) < sizes[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    return out


def _rest_norms(parts: np.ndarray) -> np.ndarray:
    """The norm of the components from each step on; the last column is zero."""
    steps = [np.square(parts[:, at : at + STEP]).sum(1) for at in range(0, parts.shape[1], STEP)]
    rest = np.cumsum(np.stack(steps[::-1], axis=1), axis=1)[:, ::-1]
    return np.sqrt(np.concatenate([rest, np.zeros((len(parts), 1))], axis=1))


def build_block(table: pa.Table) -> Block:
    """Reads a block's rows; components with the largest squares come first, so that bounds fall fast."""
    vectors = table["vector"].combine_chunks()
    width = -(-max(vectors.value_lengths().to_numpy().max(initial=0), 1) // STEP) * STEP
    parts = _matrix(vectors, width)
    order = np.argsort(-np.square(parts).sum(0), kind="stable")
    parts = parts[:, order]
    return Block(table["key"].to_numpy(), table["group"].to_numpy(), parts, _rest_norms(parts), order)


def reached(anchors: np.ndarray, rests: np.ndarray, block: Block, threshold: float) -> tuple[np.ndarray, ...]:
    """Pairs of anchor and row whose inner product is at least ``threshold``, with the product."""
    bound = threshold * (1 - 1e-9) if np.isfinite(threshold) else threshold
    # A row is listed in the steps before the one from which its norm can't reach the threshold.
    listed = (block.norms * rests[:, 0].max() >= bound).sum(1).clip(max=block.norms.shape[1] - 1)
    by_length = np.argsort(-listed, kind="stable")
    listed = listed[by_length]
    scores = np.zeros((len(anchors), int((listed > 0).sum())))
    for step in range(int(listed.max(initial=0))):
        rows = int((listed > step).sum())
        at = slice(step * STEP, step * STEP + STEP)
        scores[:, :rows] += anchors[:, at] @ block.parts[by_length[:rows], at].T
    rows, listed = by_length[: scores.shape[1]], listed[: scores.shape[1]]
    left, right = np.nonzero(scores + rests[:, listed] * block.norms[rows, listed] >= bound)
    found, rows, open_ = scores[left, right], rows[right], listed[right] < block.norms.shape[1] - 1
    for at in range(0, len(left), 100_000):
        part = np.flatnonzero(open_[at : at + 100_000]) + at
        found[part] = np.einsum("ij,ij->i", anchors[left[part]], block.parts[rows[part]])
    exact = found >= threshold
    return left[exact], rows[exact], found[exact]


def fill_windows(table: pa.Table, block: Block, same: bool, size: int) -> pa.RecordBatch:
    """The best ``size`` rows of the block in every window of every anchor.

    A window is a range of scores. ``same`` tells whether an anchor looks for rows of
    its own group, itself excluded, or of other groups.
    """
    vectors = _matrix_like(table["vector"].combine_chunks(), block)
    rests = _rest_norms(vectors)
    keys, groups = table["key"].to_numpy(), table["group"].to_numpy()
    windows = [[(x["id"], x["low"], x["high"]) for x in own] for own in table["windows"].to_pylist()]
    waiting = np.array([k for k, own in enumerate(windows) if own], np.int64)
    highest = np.array([max((x[2] for x in own), default=0) for own in windows])
    lowest = np.array([min((x[1] for x in own), default=0) for own in windows])
    out: list[tuple] = []
    top = rests[:, 0].max(initial=0) * block.norms[:, 0].max(initial=0)
    for level in LEVELS:
        threshold = level * top if level > 0 else level
        tried = waiting[highest[waiting] >= threshold]
        if not len(tried):
            continue
        left, rows, scores = reached(vectors[tried], rests[tried], block, threshold)
        left = tried[left]
        fits = (groups[left] == block.groups[rows]) == same
        fits &= (keys[left] != block.keys[rows]) & (scores <= highest[left]) & (scores >= lowest[left])
        left, rows, scores = left[fits], rows[fits], scores[fits]
        order = np.lexsort((block.keys[rows], -scores, left))
        left, rows, scores = left[order], rows[order], scores[order]
        starts, done = np.searchsorted(left, tried), []
        ends = np.searchsorted(left, tried, side="right")
        for anchor, a, b in zip(tried.tolist(), starts.tolist(), ends.tolist(), strict=True):
            own, best = scores[a:b], []
            for name, low, high in windows[anchor]:
                first = a + np.searchsorted(-own, -high)
                last = a + np.searchsorted(-own, -low, side="right")
                best.append((name, first, min(last, first + size), last - first >= size or low >= threshold))
            if all(x[3] for x in best) or level == LEVELS[-1]:
                done.append(anchor)
                out += [(keys[anchor], x[0], block.keys[rows[k]], scores[k]) for x in best for k in range(x[1], x[2])]
        waiting = np.setdiff1d(waiting, done)
    columns = list(zip(*out)) if out else [[], [], [], []]
    kinds = (pa.int64(), pa.int64(), pa.int64(), pa.float64())
    return pa.record_batch([pa.array(x, kind) for x, kind in zip(columns, kinds)], ["anchor", "id", "key", "score"])


def _matrix_like(column: pa.Array, block: Block) -> np.ndarray:
    """Anchors with their components in the block's order; those that no row has don't count."""
    width = block.parts.shape[1]
    return _matrix(column, max(width, int(column.value_lengths().to_numpy().max(initial=0))))[:, block.order]


def search(batches: Iterator[pa.RecordBatch], same: bool, size: int) -> Iterator[pa.RecordBatch]:
    """Reads rows sorted by block, in each block the rows before the anchors."""
    held, block, number = [], None, None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        numbers, anchor = table["block"].to_numpy(), table["anchor"].to_numpy()
        cuts = np.flatnonzero((np.diff(numbers) != 0) | (np.diff(anchor) != 0)) + 1
        for a, b in zip([0, *cuts.tolist()], [*cuts.tolist(), len(table)], strict=True):
            part = table[a:b]
            if b > a and numbers[a] != number:
                held, block, number = [], None, numbers[a]
            if b > a and not anchor[a]:
                held.append(part)
            elif held:
                block = block or build_block(pa.concat_tables(held))
                for at in range(0, b - a, ANCHORS):
                    yield fill_windows(part[at : at + ANCHORS], block, same, size)


def _best_in_windows(rows: DataFrame, anchors: DataFrame, blocks: int, same: bool, size: int) -> DataFrame:
    """The best rows of every window over all blocks, numbered by ``rank``."""
    block = F.pmod(F.xxhash64("key"), F.lit(blocks)).cast("int").alias("block")
    every = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block")
    kind = "array<struct<id: bigint, low: double, high: double>>"
    both = rows.select(block, F.lit(0).alias("anchor"), "key", "group", "vector", F.lit(None).cast(kind).alias("windows"))
    both = both.unionAll(anchors.select(every, F.lit(1).alias("anchor"), "key", "group", "vector", F.col("windows").cast(kind)))
    dealt = both.repartition(blocks, "block").sortWithinPartitions("block", "anchor")
    found = dealt.mapInArrow(lambda x: search(x, same, size), "anchor long, id long, key long, score double")
    rank = F.row_number().over(Window.partitionBy("anchor", "id").orderBy(F.desc("score"), "key"))
    return found.withColumn("rank", rank).where(F.col("rank") <= size)


def hard_negatives(
    vectors: DataFrame,
    anchor: Column,
    positives: int = 5,
    negatives: int = 10,
    low: int = 30,
    high: int = 90,
    key: str = "vec_id",
    vector: str = "embedding",
    group: str = "label",
) -> DataFrame:
    """For each anchor and each of its positives, the best rows of other groups that score less than the positive.

    The score of two rows is their inner product; higher scores come first, ties by
    the smaller key. Positives are the anchor's ``positives`` best other rows of its
    group. Negatives are the best ``negatives`` rows of other groups that score
    between ``low`` and ``high`` percent of the positive. Returns ``anchor_id``,
    ``positive_id``, ``rank``, ``negative_id``, ``positive_score`` and
    ``negative_score``, with fewer rows or none where a range holds fewer.

    Rows with a null key, group or vector, or a component that is null, infinite or
    not a number, take no part. A shorter vector counts as if zeros followed. Keys
    should be unique: rows that repeat one compete as separate rows, and anchors are
    told apart by key alone, so of anchors that repeat a key one is searched for.
    Scores of vectors of whole numbers are exact up to 2^53. ``anchor`` marks the
    anchors, which should be a small share of the rows, as each is compared with all.
    """
    ship_library(vectors.sparkSession)
    whole = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.where(whole & F.col(group).isNotNull() & F.col(key).isNotNull()).select(
        F.col(key).cast("long").alias("key"),
        F.xxhash64(group).alias("group"),
        F.col(vector).cast("array<double>").alias("vector"),
        F.coalesce(anchor, F.lit(False)).alias("chosen"),
    )
    blocks = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    blocks = max(blocks, -(-rows.count() // BLOCK_ROWS))
    anchors = rows.where("chosen").dropDuplicates(["key"]).drop("chosen")
    rows = rows.drop("chosen")
    every = F.array(F.struct(F.lit(0).alias("id"), F.lit(float("-inf")).alias("low"), F.lit(float("inf")).alias("high")))
    own = _best_in_windows(rows, anchors.withColumn("windows", every), blocks, True, positives)
    window = F.struct(
        F.col("rank").alias("id"), (F.col("score") * low / 100).alias("low"), (F.col("score") * high / 100).alias("high")
    )
    windows = own.groupBy(F.col("anchor").alias("key")).agg(
        F.collect_list(window).alias("windows"),
        F.map_from_entries(F.collect_list(F.struct("rank", F.struct("key", "score")))).alias("positives"),
    )
    windows = windows.checkpoint()
    found = _best_in_windows(rows, anchors.join(windows, "key"), blocks, False, negatives)
    positive = F.col("positives")[F.col("id").cast("int")]
    return found.join(windows.select(F.col("key").alias("anchor"), "positives"), "anchor").select(
        F.col("anchor").alias("anchor_id"),
        positive["key"].alias("positive_id"),
        "rank",
        F.col("key").alias("negative_id"),
        positive["score"].alias("positive_score"),
        F.col("score").alias("negative_score"),
    )
