"""Mixing sources to target weights: budgets flow down a tree, and each leaf fills its budget from seeded epochs.

A node never gets more than its leaves can supply in ``max_epochs`` passes.
What it cannot use goes to its siblings by their weights; only what all
siblings together cannot use reaches the siblings of their parent.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barforge.llm.steps import kept
from barforge.operators.joins import join_dimension

# Documents of a leaf are cut into this many hash ranges; only the range in which a budget ends needs sorting.
RANGES = 4096


def share_out(nodes: DataFrame, parent: list[str], node: str) -> DataFrame:
    """Split each parent's ``budget`` among its nodes by ``weight``, none above its ``supply``.

    Adds ``given``.  In order of supply per weight, a node is full as long as
    its supply is below its part of what the fuller ones leave; all later
    nodes divide the rest by weight.  Weights that are NULL or not positive
    count as nothing, so such a node gets only what no other node can use.
    """
    weight = F.greatest(F.coalesce("weight", F.lit(0.0)), F.lit(1e-12))
    order = Window.partitionBy(*parent).orderBy(F.col("supply") / weight, node)
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    after = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    left = F.col("budget") - F.coalesce(F.sum("supply").over(before), F.lit(0.0))
    level = left / F.sum(weight).over(after)
    full = F.when(F.col("supply") > level * weight, level)
    rows = nodes.withColumn("_level", full)
    rows = rows.withColumn("_first", F.first("_level", ignorenulls=True).over(
        order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)))
    return rows.withColumn("given", F.when(F.col("_first").isNull(), F.col("supply")).otherwise(
        F.least("supply", F.col("_first") * weight))).drop("_level", "_first")


def leaf_budgets(leaves: DataFrame, levels: list[str], weights: dict[str, dict[str, float]], budget: Column, max_epochs: int) -> DataFrame:
    """The token budget of each leaf; ``leaves`` has the ``levels`` columns and ``tokens``.

    ``weights[level][value]`` is a target weight.  Siblings without one share
    what the listed weights leave of one, by their tokens, so a listed weight
    is a share of its parent and unlisted levels keep their natural mix.
    """
    rows = leaves.withColumn("supply", F.col("tokens").cast("double") * max_epochs).withColumn("budget", budget)
    for depth, level in enumerate(levels):
        parent, path = levels[:depth], levels[: depth + 1]
        known = F.coalesce(*[F.when(F.col(level).eqNullSafe(k), F.lit(float(w))) for k, w in weights.get(level, {}).items()], F.lit(None).cast("double"))
        nodes = rows.groupBy(*path).agg(F.sum("supply").alias("supply"), F.first("budget").alias("budget"))
        total = F.sum("supply").over(Window.partitionBy(*parent))
        siblings = Window.partitionBy(*parent)
        unlisted = F.sum(F.when(known.isNull(), F.col("supply"))).over(siblings)
        rest = F.greatest(F.lit(1.0) - F.coalesce(F.sum(known).over(siblings), F.lit(0.0)), F.lit(0.0))
        nodes = nodes.withColumn("weight", F.coalesce(known, rest * F.col("supply") / unlisted))
        nodes = nodes.withColumn("budget", F.least("budget", total))
        given = share_out(nodes, parent, level).select(*[F.col(c).alias(f"_{c}") for c in path], "given")
        match = [rows[c].eqNullSafe(given[f"_{c}"]) for c in path]
        rows = rows.join(given, match).drop(*[f"_{c}" for c in path]).withColumn("budget", F.col("given")).drop("given")
    return rows.drop("supply")


def _place(seed: int, epoch: Column) -> Column:
    """Where a document stands in an epoch of its leaf: a seeded hash from 0 to 2**63."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), epoch.cast("long"), F.col("doc_id")), 1)


def leaf_cuts(sizes: DataFrame, budgets: DataFrame, levels: list[str], seed: int) -> DataFrame:
    """Per leaf: the number of ``full`` epochs and the last place ``cut`` taken from the next one.

    Tokens are first summed by hash range, so that a leaf of any size is
    sorted only within the one range in which its budget ends.
    """
    plans = budgets.withColumn("full", F.floor(F.col("budget") / F.col("tokens") + 1e-9)).select(
        *[F.col(c).alias(f"_{c}") for c in levels], "full", (F.col("budget") - F.col("full") * F.col("tokens")).alias("rest"))
    keys = [f"_{c}" for c in levels]
    rows = join_dimension(sizes, plans, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in levels])
    rows = rows.where("rest >= 1").withColumn("place", _place(seed, F.col("full")))
    rows = rows.select(*keys, "rest", "tokens", "place", F.shiftrightunsigned("place", 51).alias("range"))
    by_range = Window.partitionBy(*keys).orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ends = (
        rows.groupBy(*keys, "range").agg(F.sum("tokens").alias("inside"), F.first("rest").alias("_rest"))
        .withColumn("before", F.coalesce(F.sum("inside").over(by_range), F.lit(0)))
        .where("before < _rest and before + inside >= _rest")
        .select(*[F.col(c).alias(f"_{c}") for c in keys], F.col("range").alias("_range"), "before")
    )
    match = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in keys] + [F.col("range") == F.col("_range")]
    order = Window.partitionBy(*keys).orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    last = (
        join_dimension(rows, ends, match)
        .withColumn("before", F.col("before") + F.coalesce(F.sum("tokens").over(order), F.lit(0)))
        .where("before < rest").groupBy(*keys).agg(F.max("place").alias("cut"))
        .select(*[F.col(c).alias(f"_{c}") for c in keys], "cut")
    )
    return plans.join(last, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in keys], "left").select(*keys, "full", "cut")


def mix(
    docs: DataFrame, levels: list[str], weights: dict[str, dict[str, float]],
    budget: float | None = None, max_epochs: int = 2, seed: int = 17,
) -> DataFrame:
    """``docs`` mixed to target weights, with column ``epoch`` for each time a document is used.

    ``levels`` name the columns of the source tree from the root down.
    ``budget`` is the number of tokens wanted (default: as many as there
    are), counted as words.  A leaf reads whole epochs, each in its own
    seeded order, and from the last one the shortest run of documents that
    covers its budget.

    Texts are never shuffled: each leaf's decision is a number of epochs and
    a place in the next one, which every row compares with its own.  NULL
    level values form a leaf of their own.  NULL and empty texts have no
    tokens; they are used once per full epoch, or once in a leaf that has no
    tokens at all.  Repeated rows share a place.  An empty table stays empty.
    """
    sizes = kept(docs.select("doc_id", *levels, F.regexp_count(F.coalesce("text", F.lit("")), F.lit(r"\S+")).cast("long").alias("tokens")))
    leaves = kept(sizes.groupBy(*levels).agg(F.sum("tokens").alias("tokens")))
    supply = leaves.agg(F.sum("tokens")).first()[0] or 0
    wanted = F.lit(float(supply if budget is None else budget))
    budgets = kept(leaf_budgets(leaves.where("tokens > 0"), levels, weights, wanted, max_epochs))
    cuts = kept(leaf_cuts(sizes, budgets, levels, seed))
    own = docs.withColumn("_row", F.struct(*[F.col(c) for c in docs.columns]))
    match = [F.col(f"_row.{c}").eqNullSafe(F.col(f"_{c}")) for c in levels]
    rows = join_dimension(own.select("_row", "doc_id"), cuts, match, "left")
    part = F.when(_place(seed, F.col("full")) <= F.col("cut"), F.lit(1)).otherwise(F.lit(0))
    times = F.coalesce(F.col("full") + part, F.lit(1)).cast("int")
    epochs = F.when(times > 0, F.sequence(F.lit(0), times - 1))
    return rows.withColumn("_epoch", F.explode(epochs)).select(
        *[F.col(f"_row.{c}").alias(c) for c in docs.columns if c != "epoch"], F.col("_epoch").alias("epoch"))
