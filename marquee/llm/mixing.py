"""Mixing sources to target weights by hierarchical budgeting.

Domains, their languages and their sources form a tree.  A token budget flows down it by
weight.  Where a branch holds less than its share, its siblings take the rest up; only
what a whole parent cannot hold goes to the parent's own siblings.  Each leaf then gives
the first documents, up to its tokens, of a seeded order; beyond its own size it starts
the next epoch, with a new order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.session import Stages

LEVELS = ("domain", "lang", "source")
# Relative weights of languages; sources of a language weigh the same.
LANGUAGE_WEIGHTS = {"lang": {"en": 6.0, "de": 2.0, "fr": 2.0, "es": 2.0}}
MAX_EPOCHS = 4
SEED = 11
BYTES_PER_TOKEN = 4
# A seeded order is searched by ranges of this many leading bits before single documents.
RANGE_BITS = 12


def estimated_tokens() -> Column:
    """Tokens of a text by its length in UTF-8 bytes; none for null and empty texts."""
    return F.ceil(F.coalesce(F.octet_length("text"), F.lit(0)) / BYTES_PER_TOKEN).cast("long")


def _weight(level: str, weights: dict[str, dict[str, float]]) -> Column:
    """A value's given weight; values that are not listed weigh 1."""
    out = F.lit(1.0)
    for value, weight in weights.get(level, {}).items():
        out = F.when(F.col(level) == value, F.lit(float(weight))).otherwise(out)
    return out


def _share_out(nodes: DataFrame, parent: list[str]) -> DataFrame:
    """Divides ``budget`` of each parent among its children by weight, none above its capacity.

    Children that fill up first, in order of capacity for their weight, free the rest for the others.
    """
    fills_at = F.when(F.col("weight") > 0, F.col("capacity") / F.col("weight")).otherwise(float("inf"))
    order = Window.partitionBy(*parent).orderBy("fills_at", *nodes.columns[len(parent):len(parent) + 1])
    before, after = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    level = (F.col("budget") - F.coalesce(F.sum("capacity").over(before), F.lit(0))) / F.sum("weight").over(after)
    ranked = nodes.withColumn("fills_at", fills_at).withColumns(
        {"level": F.when(F.sum("weight").over(after) > 0, level).otherwise(0.0), "place": F.row_number().over(order)})
    full = F.col("fills_at") <= F.col("level")
    open_level = F.min(F.when(~full, F.struct("place", "level"))).over(Window.partitionBy(*parent))["level"]
    return (ranked.withColumn("open_level", open_level)
            .withColumn("budget", F.when(full, F.col("capacity")).otherwise(F.col("weight") * F.col("open_level")))
            .drop("fills_at", "level", "place", "open_level"))


def budgets(sizes: DataFrame, total: float | Column, weights: dict[str, dict[str, float]], levels: list[str],
            max_epochs: int) -> DataFrame:
    """Token budget of every leaf of ``sizes`` (the levels and ``tokens``)."""
    sizes = sizes.withColumns({"_all": F.lit(0), "capacity": (F.col("tokens") * max_epochs).cast("double")})
    everything = sizes.groupBy("_all").agg(F.sum("capacity").alias("capacity"), F.sum("tokens").alias("tokens"))
    above = everything.select("_all", F.least(F.col("capacity"), F.lit(total) if isinstance(total, (int, float))
                                              else total).cast("double").alias("budget"))
    return _hand_down(sizes, above, ["_all"], levels, weights)


def whole_budgets(sizes: DataFrame, weights: dict[str, dict[str, float]], levels: list[str], max_epochs: int) -> DataFrame:
    """Token budget of every leaf of ``sizes`` that uses all its documents and repeats what is scarce.

    The branch of the first level that holds most for its weight is used once.  The others
    are repeated until they have their weight beside it, or ``max_epochs`` epochs are used.
    """
    sizes = sizes.withColumns({"_all": F.lit(0), "capacity": (F.col("tokens") * (max_epochs - 1)).cast("double")})
    path = ["_all", *levels[:1]]
    nodes = sizes.groupBy(*path).agg(F.sum("tokens").alias("tokens"), F.sum("capacity").alias("capacity"))
    nodes = nodes.withColumn("weight", _weight(levels[0], weights) if levels else F.lit(1.0))
    most = F.max(F.when(F.col("weight") > 0, F.col("tokens") / F.col("weight"))).over(Window.partitionBy("_all"))
    # In whole tokens, as rounding must not begin another epoch.
    missing = F.floor(F.coalesce(F.col("weight") * most, F.lit(0.0)) - F.col("tokens") + 1e-3)
    above = nodes.select(*path, F.least("capacity", F.greatest(missing, F.lit(0))).cast("double").alias("budget"))
    repeated = _hand_down(sizes, above, path, levels[1:], weights)
    return repeated.withColumn("budget", F.col("tokens") + F.col("budget"))


def _hand_down(sizes: DataFrame, above: DataFrame, path: list[str], levels: list[str],
               weights: dict[str, dict[str, float]]) -> DataFrame:
    """Divides the budgets of the nodes ``above`` among the levels below them."""
    for level in levels:
        nodes = sizes.groupBy(*path, level).agg(F.sum("capacity").alias("capacity")).alias("n")
        match = [F.col(f"n.{c}").eqNullSafe(F.col(f"a.{c}")) for c in path]
        joined = nodes.join(above.alias("a"), match).select("n.*", "a.budget").withColumn("weight", _weight(level, weights))
        above = _share_out(joined, path).select(*path, level, "budget")
        path = path + [level]
    match = [F.col(f"s.{c}").eqNullSafe(F.col(f"a.{c}")) for c in path]
    return sizes.alias("s").join(above.alias("a"), match).select(*[f"s.{c}" for c in path[1:]], "s.tokens", "a.budget")


def _order(epoch: Column, seed: int) -> Column:
    """A document's place in the seeded order of an epoch."""
    return F.xxhash64(F.lit(seed), epoch, F.col("doc_id"))


def mix(documents: DataFrame, stages: Stages, total_share: float | None = 1.0,
        weights: dict[str, dict[str, float]] = LANGUAGE_WEIGHTS, levels: tuple[str, ...] = LEVELS,
        max_epochs: int = MAX_EPOCHS, seed: int = SEED) -> DataFrame:
    """The mixture: the documents' columns and ``epoch``, one row for each time a document is used.

    The budget is ``total_share`` of the documents' tokens; without a share it follows from the
    weights: every document is used, and scarce branches of the first level are repeated.  A level the table has no column
    for is one node.  Nulls of a level are a node of their own.  A leaf gives whole documents
    whose tokens, in seeded order, fit into its budget, from at most ``max_epochs`` epochs.
    Texts without tokens come with the part of the order that they lie in.  Repeated rows
    of one id share their place and are taken or left together; a column ``epoch`` is replaced.
    """
    kept = [c for c in documents.columns if c.lower() != "epoch"]
    levels = [c for c in levels if c in kept]
    slim = stages.save(documents.select("doc_id", *levels, estimated_tokens().alias("tokens")))
    sizes = slim.groupBy(*levels).agg(F.sum("tokens").alias("tokens"))
    leaves = (whole_budgets(sizes, weights, levels, max_epochs) if total_share is None else
              budgets(sizes, F.col("tokens") * total_share, weights, levels, max_epochs))
    # Sums of floating point numbers may miss a whole epoch by a hair.
    epochs = F.floor(F.when(F.col("tokens") > 0, F.col("budget") / F.col("tokens") + 1e-9)
                     .otherwise(int(total_share is None))).cast("int")
    leaves = stages.save(leaves.withColumn("epochs", epochs).withColumn(
        "rest", F.greatest(F.lit(0.0), F.col("budget") - F.col("epochs") * F.col("tokens")))
        .withColumn("leaf", F.xxhash64(*levels)).drop("tokens", "budget"))
    same = lambda a, b: [F.col(f"{a}.{c}").eqNullSafe(F.col(f"{b}.{c}")) for c in levels] or F.lit(True)
    # The last, unfinished epoch: the range of its order in which the rest runs out, then the document.
    ordered = (slim.alias("d").join(leaves.alias("l"), same("d", "l")).select("d.*", "epochs", "rest")
               .withColumn("place", _order(F.col("epochs"), seed))
               .withColumn("range", F.shiftright("place", 64 - RANGE_BITS)))
    so_far = Window.partitionBy(*levels).orderBy("range")
    last_range = (ordered.groupBy(*levels, "rest", "range").agg(F.sum("tokens").alias("n"))
                  .withColumn("start", F.sum("n").over(so_far) - F.col("n")).where("start + n > rest and start <= rest")
                  .groupBy(*levels).agg(F.min(F.struct("range", "start")).alias("last")))
    last_range = stages.save(last_range.select(*levels, "last.range", "last.start"))
    within = Window.partitionBy(*levels).orderBy("place").rangeBetween(Window.unboundedPreceding, 0)
    fits = F.col("start") + F.sum("tokens").over(within) <= F.col("rest")
    cut = (ordered.alias("o").join(last_range.alias("r"), [*_as_list(same("o", "r")), F.col("o.range") == F.col("r.range")])
           .select("o.*", "start").withColumn("fits", fits)
           .groupBy(*levels).agg(F.min(F.when(~F.col("fits"), F.col("place"))).alias("cut")))
    taken = stages.save(leaves.alias("l").join(cut.alias("c"), same("l", "c"), "left").select("l.*", "cut"))
    # Without a range in which the rest runs out, all of the epoch fits.
    whole = (F.col("rest") > 0) & F.coalesce(_order(F.col("epochs"), seed) < F.col("cut"), F.lit(True))
    times = F.col("epochs") + whole.cast("int")
    # The documents' own columns travel in a struct, so that their names clash with none here.
    whole = documents.select(F.struct(*[F.col(f"`{c}`") for c in kept]).alias("_document"), "doc_id", *levels)
    return (whole.alias("d").join(taken.alias("l"), same("d", "l")).where(times > 0)
            .select("_document", F.explode(F.sequence(F.lit(0), times - 1)).alias("epoch")).select("_document.*", "epoch"))


def _as_list(condition) -> list[Column]:
    return condition if isinstance(condition, list) else [condition]


def document_mixture(spark: SparkSession, source_dir: str) -> DataFrame:
    """The training mixture of the documents by language and source: each use of a document, by epoch."""
    documents = spark.read.parquet(f"{source_dir}/documents.parquet")
    return mix(documents, Stages(spark, "mixture")).select("doc_id", "lang", "source", estimated_tokens().alias("tokens"),
                                                           "epoch")
