"""How five document filters interact: what each removes in every order they could be applied.

Word counts come from the corpus's document-term matrix.  Each document then is one of 32
patterns of failed filters, and all orders are worked out from the counts of the patterns.

=====  ==========================================================
``A``  fewer than 50 words
``B``  distinct words are less than 65% of all words
``C``  more than 5% of the characters are capitals from A to Z
``D``  holds one of the characters ``# $ % & * |``
``E``  the text equals that of a document with a smaller id
=====  ==========================================================
"""

from __future__ import annotations

import hashlib
from itertools import permutations
from math import factorial

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.term_matrix import row_totals, term_matrix
from marquee.session import Stages

FILTERS = "ABCDE"
MIN_WORDS = 50
MIN_DISTINCT_PERCENT = 65
MAX_CAPITAL_PERCENT = 5
SYMBOLS = b"#$%&*|"
CAPITALS = bytes(range(ord("A"), ord("Z") + 1))


MARKS = "capitals: bigint, characters: bigint, symbols: boolean, digest: binary"


def _marks(texts: pa.StringArray) -> list[pa.Array]:
    """What filters C, D and E need to know of each text."""
    marks = []
    for text in texts.cast(pa.binary()):
        raw = text.as_py()
        marks.append((len(raw) - len(raw.translate(None, CAPITALS)), len(raw) != len(raw.translate(None, SYMBOLS)),
                      hashlib.sha256(raw).digest()))
    capitals, symbols, digests = zip(*marks) if marks else ((), (), ())
    return [pa.array(capitals, pa.int64()), pc.utf8_length(texts).cast(pa.int64()), pa.array(symbols, pa.bool_()),
            pa.array(digests, pa.binary())]


def failed_filters(documents: DataFrame, stages: Stages) -> DataFrame:
    """``doc_id, part, fails``: the filters each document fails, bit ``i`` for letter ``i``.

    Reads ``doc_id, text, source``; a null text or source counts as empty.  Only documents
    with an id can be copies of another, and rows repeated under one id are no copies.
    """
    row = F.struct("doc_id", F.coalesce("source", F.lit("")).alias("part"))
    matrix, _ = term_matrix(documents, row, stages, _marks, MARKS)
    rows = stages.save(row_totals(matrix).select("row.*", "words", "distinct_words"))
    # Joined by id, so that a text with very many copies doesn't gather in one task.
    firsts = rows.groupBy("digest").agg(F.min("doc_id").alias("doc_id")).withColumn("first", F.lit(True))
    flags = {"A": F.col("words") < MIN_WORDS,
             "B": 100 * F.col("distinct_words") < MIN_DISTINCT_PERCENT * F.col("words"),
             "C": 100 * F.col("capitals") > MAX_CAPITAL_PERCENT * F.col("characters"), "D": F.col("symbols"),
             "E": F.col("first").isNull() & F.col("doc_id").isNotNull()}
    fails = sum((F.when(flags[name], 1 << i).otherwise(0) for i, name in enumerate(FILTERS)), F.lit(0))
    return rows.join(firsts, ["doc_id", "digest"], "left").select("doc_id", "part", fails.alias("fails"))


def _count(which: Column) -> Column:
    return F.coalesce(F.sum(F.when(which, F.col("n"))), F.lit(0)).cast("long")


def all_orders(patterns: DataFrame) -> DataFrame:
    """Effects of each filter at each step of every order, from counts of failure patterns.

    ``patterns`` holds ``part, fails, good, toxic`` and the number ``n`` of such documents.
    """
    steps = [("".join(order), at + 1, 1 << FILTERS.index(name), sum(1 << FILTERS.index(x) for x in order[:at]))
             for order in permutations(FILTERS) for at, name in enumerate(order)]
    table = patterns.sparkSession.createDataFrame(
        [(i, *step) for i, step in enumerate(steps)], "place int, filter_order string, step int, own int, before int")
    reached = F.col("fails").bitwiseAND(F.col("before")) == 0
    failing = F.col("fails").bitwiseAND(F.col("own")) != 0
    # A filter is the first of k failed ones in a k-th of all orders.
    orders = F.expr(f"{factorial(len(FILTERS))} div bit_count(fails)")
    return (patterns.withColumn("place", F.explode(F.sequence(F.lit(0), F.lit(len(steps) - 1)))).join(table, "place")
            .groupBy("part", "filter_order", "step").agg(
                _count(reached & ~failing).alias("kept"), _count(reached & failing).alias("removed"),
                _count(~reached & failing).alias("redundant"), _count(F.col("fails") == F.col("own")).alias("unique_fails"),
                _count(reached & failing & F.col("good")).alias("good_lost"),
                _count(reached & failing & F.col("toxic")).alias("toxic_lost"),
                F.coalesce(F.sum(F.when(failing, F.col("n") * orders)), F.lit(0)).cast("long").alias("shapley")))


def audit_filters(documents: DataFrame, labels: DataFrame, stages: Stages) -> DataFrame:
    """For each source, order of the filters and step: documents kept, removed and lost there.

    ``redundant`` documents fail the step's filter but went before it; ``unique_fails`` fail
    no other filter; ``good_lost`` and ``toxic_lost`` are removed documents with that label;
    ``shapley`` sums what the filter removes over all orders.  A document labelled more than
    once is good or toxic if any of its labels says so.  Without documents there are no rows.
    """
    marks = labels.where(F.col("doc_id").isNotNull()).groupBy("doc_id").agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    known = lambda mark: F.coalesce(mark, F.lit(False)).alias(mark)
    patterns = (failed_filters(documents, stages).join(marks, "doc_id", "left")
                .groupBy("part", "fails", known("good"), known("toxic")).agg(F.count("*").alias("n")))
    return all_orders(patterns)


def document_filter_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five filters over all documents, by source, in every order."""
    return audit_filters(spark.read.parquet(f"{source_dir}/documents.parquet"),
                         spark.read.parquet(f"{source_dir}/labels.parquet"), Stages(spark, "filter-audit"))
