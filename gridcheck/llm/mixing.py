"""Mixes sources to target weights down a tree such as domain, language, source.

Budgets of tokens flow from the root to the leaves by the weights among siblings.
A branch that lacks tokens takes what it has, and one that must keep more than its
share keeps that; its siblings share the difference, and only when none of them can
does it reach the branches of their parent. Each
leaf is then read in seeded random order, epoch after epoch, up to its budget.

Everything is Spark functions. A leaf's prefix is found as a threshold on the
hash that orders its rows: sums per hash range find the range where the budget
ends, and only that range is put in order. No leaf, however large, is sorted or
gathered in one task. The texts are read twice: once to measure them, after which
all planning works on the stored measures, and once to repeat or drop them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridcheck.llm.rows import stored, whole_row, with_results
from gridcheck.session import run_dir

RANGES = 4096
TOTALS = 64  # totals that are tried to come near the targets


def word_count(text: str = "text") -> Column:
    """Tokens by white space, the default measure of a document."""
    trimmed = F.trim(F.coalesce(F.col(text), F.lit("")), F.lit(" \t\n\x0b\x0c\r"))
    return F.when(trimmed == "", 0).otherwise(F.size(F.split(trimmed, "[ \t\n\x0b\x0c\r]+"))).cast("long")


def kind_of_text(text: str = "text") -> Column:
    """``table`` for texts with a vertical bar per hundred characters or more, else ``prose``."""
    bars = F.length(text) - F.length(F.translate(F.col(text), "|", ""))
    return F.when(bars * 100 >= F.length(text), F.when(bars > 0, "table").otherwise("prose")).otherwise("prose")


def _share_out(nodes: DataFrame, parent: list[str]) -> DataFrame:
    """Splits ``_given`` of each parent among its children by ``_weight``, none below its ``_least`` or above its ``_room``.

    A child gets the level times its weight, within its bounds. What all get together
    grows with the level, faster from where a child leaves its lower bound and slower
    from where it is full. The last such point that is within the given tokens leads to
    the level.
    """
    siblings = Window.partitionBy(*parent)
    sums = nodes.withColumn("_base", F.sum("_least").over(siblings)).withColumn("_all", F.sum("_weight").over(siblings))
    bounds = [
        F.struct((F.col(bound) / F.col("_weight")).alias("level"), (F.col("_weight") * sign).alias("slope"))
        for bound, sign in (("_least", 1), ("_room", -1))
    ]
    points = sums.withColumn("_point", F.explode(F.array(*bounds)))
    upto = siblings.orderBy("_point.level")
    slope, offset = F.sum("_point.slope").over(upto), F.sum(F.col("_point.slope") * F.col("_point.level")).over(upto)
    points = points.withColumn("_slope", slope).withColumn("_offset", offset)
    reached = F.col("_base") + F.col("_slope") * F.col("_point.level") - F.col("_offset") <= F.col("_given") * (1 + 1e-12)
    level = F.when(F.col("_slope") > 1e-9 * F.col("_all"), (F.col("_given") - F.col("_base") + F.col("_offset")) / F.col("_slope"))
    level = F.when(reached, F.struct(F.col("_point.level").alias("at"), F.coalesce(level, F.col("_point.level")).alias("level")))
    points = points.withColumn("_level", F.coalesce(F.max(level).over(siblings)["level"], F.lit(0.0))).where("_point.slope > 0")
    share = F.greatest("_least", F.least("_room", F.col("_level") * F.col("_weight")))
    return points.withColumn("_given", share).select(*nodes.columns)


def _weight(path: list[str], weights: dict[tuple, float]) -> Column:
    """The weight of a node among its siblings."""
    weight = F.lit(1.0)
    for named, value in weights.items():
        if len(named) == len(path):
            same = [F.col(x).eqNullSafe(F.lit(y)) for x, y in zip(path, named, strict=True)]
            weight = F.when(_all(same), float(value)).otherwise(weight)
    return weight


def fitting_extra(leaves: DataFrame, levels: list[str], weights: dict[tuple, float], min_epochs: int, max_epochs: int) -> float:
    """The tokens on top of ``min_epochs`` with which the leaves' shares come nearest to their targets.

    Tries totals from one epoch of all tokens to what brings every leaf down to its
    target, in equal ratios, and takes the least total among equally good ones.
    """
    leaves = leaves.where("_tokens > 0").withColumn("_target", F.lit(1.0))
    for depth in range(1, len(levels) + 1):
        path = levels[:depth]
        nodes = leaves.select(*path).distinct().withColumn("_weight", _weight(path, weights))
        share = F.col("_weight") / F.sum("_weight").over(Window.partitionBy(*(path[:-1] or [F.lit(0)])))
        leaves = leaves.join(nodes.withColumn("_share", share).drop("_weight"), path)
        leaves = leaves.withColumn("_target", F.col("_target") * F.col("_share")).drop("_share")
    ends = leaves.agg(F.sum("_tokens").cast("double").alias("low"), F.max(F.col("_tokens") / F.col("_target")).alias("high")).first()
    if ends["low"] is None:
        return 0.0
    steps = [ends["low"] * max(min_epochs, 1) * (ends["high"] / ends["low"]) ** (k / TOTALS) for k in range(TOTALS + 1)]
    tried = leaves.withColumn("_total", F.explode(F.array(*map(F.lit, steps))))
    taken = F.greatest(F.col("_tokens") * min_epochs, F.least(F.col("_tokens") * max_epochs, F.col("_target") * F.col("_total")))
    tried = tried.withColumn("_taken", taken.cast("double"))
    sums = tried.groupBy("_total").agg(F.sum("_taken").alias("_sum"))
    missed = F.sum(F.abs(F.col("_taken") / F.col("_sum") - F.col("_target")))
    best = tried.join(F.broadcast(sums), "_total").groupBy("_total", "_sum").agg(F.round(missed, 6).alias("_missed"))
    return max(0.0, best.orderBy("_missed", "_sum").first()["_sum"] - ends["low"] * min_epochs)


def leaf_budgets(
    leaves: DataFrame, levels: list[str], weights: dict[tuple, float], extra: float, min_epochs: int, max_epochs: int
) -> DataFrame:
    """Token budgets of the leaves, whose own tokens are in column ``_tokens``.

    ``weights`` maps a path from the root, such as ("prose", "en"), to its weight
    among its siblings; paths that aren't named weigh 1. The total is ``min_epochs``
    of all tokens and ``extra`` on top. All of it is shared out by weight, but each
    leaf gets at least ``min_epochs`` and at most ``max_epochs`` of its tokens.
    """
    tree = leaves.withColumn("_room", F.col("_tokens") * F.lit(float(max_epochs)))
    tree = tree.withColumn("_least", F.col("_tokens") * F.lit(float(min_epochs)))
    given = tree.agg(F.least(F.sum("_least") + F.lit(float(extra)), F.sum("_room")).alias("_given"))
    nodes, above = given, []
    for depth, level in enumerate(levels, 1):
        path = levels[:depth]
        children = tree.groupBy(*path).agg(F.sum("_room").alias("_room"), F.sum("_least").alias("_least"))
        children = children.withColumn("_weight", _weight(path, weights))
        joined = children.join(nodes.select(*above, "_given"), above) if above else children.crossJoin(F.broadcast(given))
        nodes, above = _share_out(joined, above or [F.lit(0)]).select(*path, "_given"), path
    return leaves.join(nodes, levels).withColumnRenamed("_given", "_budget")


def _all(conditions: list[Column]) -> Column:
    out = conditions[0]
    for condition in conditions[1:]:
        out = out & condition
    return out


def mix_sources(
    documents: DataFrame,
    levels: dict[str, Column],
    weights: dict[tuple, float] | None = None,
    extra_share: float | None = 1.0,
    min_epochs: int = 0,
    max_epochs: int = 4,
    seed: int = 0,
    key: str = "doc_id",
    tokens: Column | None = None,
) -> DataFrame:
    """Repeats and drops documents so that the tokens of the tree's leaves follow the weights.

    The total is ``min_epochs`` of all tokens plus ``extra_share`` of them, or as
    much as ``max_epochs`` allows; without an ``extra_share``, the total that brings
    the leaves nearest to their targets. Returns the input's columns with the leaf's
    ``levels``, ``epoch`` (from 0) and ``n_tokens``. The document at the end of a
    budget is taken whole. A null level is a branch of its own; rows with equal
    keys stand together in the order of a leaf; documents without tokens come with
    those around them.
    """
    names = [f"_level{k}" for k in range(len(levels))]
    count = word_count() if tokens is None else tokens
    values = [F.coalesce(v.cast("string"), F.lit("")).alias(n) for n, v in zip(names, levels.values(), strict=True)]
    rows = documents.select(whole_row(documents), F.col(key).alias("_key"), *values, count.alias("_n"))
    store = run_dir(documents.sparkSession, "mixing")
    measured = stored(rows.select("_key", *names, "_n"), f"{store}/measured")
    leaves = measured.groupBy(*names).agg(F.sum("_n").alias("_tokens"))
    total = leaves.agg(F.sum("_tokens")).first()[0] or 0
    paths = {tuple(map(str, k)): v for k, v in (weights or {}).items()}
    extra = fitting_extra(leaves, names, paths, min_epochs, max_epochs) if extra_share is None else total * extra_share
    budgets = leaf_budgets(leaves, names, paths, extra, min_epochs, max_epochs)
    full = F.when(F.col("_tokens") > 0, F.floor(F.col("_budget") / F.col("_tokens") + 1e-9)).otherwise(min_epochs).cast("long")
    budgets = budgets.withColumn("_full", full)
    budgets = budgets.withColumn("_rest", F.greatest(F.lit(0.0), F.col("_budget") - F.col("_full") * F.col("_tokens")))
    budgets = stored(budgets.select(*names, "_full", "_rest"), f"{store}/budgets")
    place = F.xxhash64(F.lit(seed), F.col("_full"), F.col("_key"))
    narrow = measured.join(budgets.where("_rest >= 1"), names)
    narrow = narrow.select(*names, "_rest", "_n", place.alias("_place"))
    part = F.floor(F.col("_place") / (2**64 // RANGES))
    sums = narrow.groupBy(*names, "_rest", part.alias("_part")).agg(F.sum("_n").alias("_n"))
    before = Window.partitionBy(*names).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    sums = sums.withColumn("_before", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    last = sums.where("_before < _rest and _before + _n >= _rest").select(*names, "_part", "_before")
    inside = narrow.withColumn("_part", part).join(last, [*names, "_part"])
    within = Window.partitionBy(*names).orderBy("_place").rangeBetween(Window.unboundedPreceding, 0)
    reached = inside.withColumn("_upto", F.col("_before") + F.sum("_n").over(within)).where("_upto >= _rest")
    ends = reached.groupBy(*names).agg(F.min("_place").alias("_end"))
    plan = stored(budgets.join(ends, names, "left"), f"{store}/plan")
    taken = F.col("_full") + F.when(place <= F.col("_end"), 1).otherwise(0)
    chosen = rows.join(plan, names).withColumn("_taken", taken.cast("int")).where("_taken > 0")
    chosen = chosen.withColumn("_epoch", F.explode(F.sequence(F.lit(0), F.col("_taken") - 1)))
    results = {f"mix_{x}": F.col(n) for n, x in zip(names, levels, strict=True)}
    return chosen.select(*with_results(documents, results | {"epoch": F.col("_epoch"), "n_tokens": F.col("_n")}))
