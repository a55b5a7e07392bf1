"""Shards of equal size by k-d tree partitioning of document metadata.

A node of the tree is split along its widest metadata dimension where its bytes divide
evenly.  That weighted median is found by counting bytes per range of the dimension and
looking closer into the range it lies in, so no node is ever sorted or gathered.  The tree
is a small table; documents find their shard by joining it, without a shuffle of texts.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.session import Stages

DIMENSIONS = ("source", "lang", "n_chars")
SHARDS = 8
# A position along a dimension has 31 bits; 32 bits of a hash of the id separate equal positions.
POSITIONS = 2**31 - 1
TIE_BITS = 32
# A search for a median looks at so many ranges at a time, in four steps.
RANGE_BITS = 16
# Shares of a shard that are numbered on their own.
SLOT_GROUPS = 4096


def byte_size() -> Column:
    """Bytes of a document in its shard: its text in UTF-8 and a line end."""
    return F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 1


def _place(documents: DataFrame, dimension: str) -> Column:
    """A number along the dimension: numbers as they are, other values by hash, nulls first."""
    if dict(documents.dtypes)[dimension] in ("tinyint", "smallint", "int", "bigint", "float", "double"):
        number = F.col(dimension).cast("double")
        return F.when(F.isnan(number) | (F.abs(number) == float("inf")), None).otherwise(number)
    return F.crc32(F.col(dimension).cast("string")).cast("double")


def positioned(documents: DataFrame, dimensions: tuple[str, ...], bounds: list[tuple]) -> DataFrame:
    """Adds ``_keys``: for each dimension a sortable number of position and tie-break."""
    tie = F.xxhash64("doc_id").bitwiseAND(F.lit(2**TIE_BITS - 1))
    keys = []
    for dimension, (low, high) in zip(dimensions, bounds):
        share = (_place(documents, dimension) - F.lit(low)) / F.lit(max(high - low, 1e-300))
        position = F.floor(F.coalesce(share, F.lit(0.0)) * POSITIONS).cast("long")
        keys.append(F.shiftleft(position, TIE_BITS) + tie)
    return documents.withColumns({"_keys": F.array(*keys), "_node": F.lit(0)})


def _descend(rows: DataFrame, cuts: DataFrame) -> DataFrame:
    """Moves each row of a split node to the side of the cut it lies on."""
    right = F.element_at("_keys", F.col("dimension")) >= F.col("cut")
    return (rows.join(cuts.select("_node", "dimension", "cut", "left"), "_node", "left")
            .withColumn("_node", F.col("_node") + F.when(right, F.col("left")).otherwise(0))
            .drop("dimension", "cut", "left"))


def _split(rows: DataFrame, nodes: DataFrame, n_dimensions: int, stages: Stages) -> DataFrame:
    """The cut of every node with more than one shard: dimension, key, and shards on its left."""
    keys = [F.element_at("_keys", i + 1) for i in range(n_dimensions)]
    widths = [F.struct(F.shiftright(F.max(k) - F.min(k), TIE_BITS), F.lit(-i).alias("at")) for i, k in enumerate(keys)]
    widest = F.greatest(*widths) if n_dimensions > 1 else widths[0]
    found = stages.save(
        rows.join(nodes.where("shards > 1"), "_node").groupBy("_node", "shards")
        .agg((1 - widest["at"]).alias("dimension"), F.sum("_size").alias("bytes"))
        .select("_node", "shards", "dimension", F.expr("shards div 2").cast("int").alias("left"),
                F.expr("bytes * (shards div 2) / shards").cast("double").alias("need"), F.lit(0).cast("long").alias("cut")))
    for shift in range(4 * RANGE_BITS - RANGE_BITS, -1, -RANGE_BITS):
        within = F.shiftright(F.element_at("_keys", F.col("dimension")) - F.col("cut"), shift)
        order = Window.partitionBy("_node").orderBy("range")
        closer = (rows.join(found, "_node").withColumn("range", within)
                  .where((F.col("range") >= 0) & (F.col("range") < 2**RANGE_BITS))
                  .groupBy(*found.columns, "range").agg(F.sum("_size").alias("bytes"))
                  .withColumn("until", F.sum("bytes").over(order))
                  .where("until >= need and until - bytes < need")
                  .withColumn("cut", F.col("cut") + F.shiftleft("range", shift))
                  .withColumn("need", F.col("need") - F.col("until") + F.col("bytes")))
        if shift == 0:  # the last document goes to the side that it leaves closer to its share
            closer = closer.withColumn("cut", F.col("cut") + (F.col("need") > F.col("bytes") / 2).cast("int"))
        found, before = stages.save(closer.select(found.columns)), found
        stages.drop(before)
    return found


def shard_documents(documents: DataFrame, stages: Stages, shards: int | None = None, target_bytes: int | None = None,
                    dimensions: tuple[str, ...] = DIMENSIONS) -> DataFrame:
    """The documents with the number of their ``shard``, from 0; a column of that name is replaced.

    Give the number of ``shards``, or ``target_bytes`` for as many as bring each down to
    that size.  Reads ``doc_id``, ``text`` and the ``dimensions``.  Shards differ in bytes by
    about one document for each level of the tree.  Null texts count one byte, nulls in a
    dimension come first, repeated rows stay together, and an empty table stays empty.
    """
    kept = [c for c in documents.columns if c.lower() != "shard"]
    documents = documents.select(*[F.col(f"`{c}`") for c in kept])
    slim = stages.save(documents.select("doc_id", *dimensions, byte_size().alias("_size")))
    totals = slim.agg(F.sum("_size"), *[f(_place(slim, d)) for d in dimensions for f in (F.min, F.max)]).first()
    bounds = [(totals[i] or 0.0, totals[i + 1] or 0.0) for i in range(1, len(totals), 2)]
    count = shards or max(1, -(-(totals[0] or 0) // target_bytes))
    rows = stages.save(positioned(slim, dimensions, bounds).select("_size", "_keys", "_node"))
    stages.drop(slim)
    nodes = documents.sparkSession.range(1).select(F.lit(0).alias("_node"), F.lit(int(count)).alias("shards"))
    levels = []
    for _ in range(int(count - 1).bit_length()):
        cuts = _split(rows, nodes, len(dimensions), stages)
        levels.append(cuts)
        halves = F.explode(F.array(F.struct(F.col("_node"), F.col("left").alias("shards")),
                                   F.struct((F.col("_node") + F.col("left")).alias("_node"),
                                            (F.col("shards") - F.col("left")).alias("shards"))))
        nodes = cuts.select(halves.alias("half")).select("half.*")
        moved = stages.save(_descend(rows, cuts))
        stages.drop(rows)
        rows = moved
    stages.drop(rows)
    # The documents' own columns travel in a struct, so that their names clash with none here.
    whole = documents.select(F.struct(*[F.col(f"`{c}`") for c in kept]).alias("_document"), "doc_id", *dimensions)
    placed = reduce(_descend, levels, positioned(whole, dimensions, bounds))
    return placed.select("_document.*", F.col("_node").alias("shard"))


def number_slots(rows: DataFrame, stages: Stages) -> DataFrame:
    """Adds ``slot``: a gapless number from 0 within each shard.

    Shards are numbered in many small groups at once; a group starts where the sizes of
    those before it end.
    """
    group = F.pmod(F.xxhash64("doc_id"), F.lit(SLOT_GROUPS))
    rows = stages.save(rows.withColumn("_group", group))
    before = Window.partitionBy("shard").orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)
    starts = (rows.groupBy("shard", "_group").agg(F.count("*").alias("n"))
              .withColumn("_start", F.coalesce(F.sum("n").over(before), F.lit(0))).drop("n"))
    within = F.row_number().over(Window.partitionBy("shard", "_group").orderBy("doc_id"))
    return (rows.withColumn("_within", within).join(starts, ["shard", "_group"])
            .withColumn("slot", F.col("_start") + F.col("_within") - 1).drop("_group", "_start", "_within"))


def document_shards(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's size, text checksum, and its place in one of eight shards of equal bytes."""
    documents = spark.read.parquet(f"{source_dir}/documents.parquet")
    stages = Stages(spark, "shards")
    checksum = F.crc32(F.coalesce("text", F.lit("")))
    placed = shard_documents(documents, stages, SHARDS).select(
        "doc_id", byte_size().alias("size"), checksum.alias("text_crc32"), F.lit("bytes").alias("law"), "shard")
    return number_slots(placed, stages).select("doc_id", "size", "text_crc32", "law", "shard", "slot",
                                               F.lit(None).cast("int").alias("grown_shard"))
