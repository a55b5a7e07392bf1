"""Token totals by source, language and tokenizer, maintained from signed changes.

Every batch writes one signed entry for each document it adds, and one that takes back
the entry it replaces or deletes.  Entries lie in buckets of documents, and a batch reads
only those of its own documents and tokenizer.  Totals are sums over the batches' rollups, so
they are never recomputed from the documents.  A batch counts from the moment its commit is
written; commits are numbered, and a batch that finds its number taken looks again at what
it replaces.  A repeated batch changes nothing, and what a broken run left is never read.
"""

from __future__ import annotations

import base64
import os
import re
import uuid
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.session import path_exists, run_folder

RANKS_FILE = "byte_bpe_50k.tiktoken"
# The split pattern that belongs to the byte-level rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# The pattern's engine overflows on very long white space.  Such a run is one piece, but for a last
# character before further text, and is encoded as that.
LONG_SPACE = re.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{1000,}")
KEYS = ("source", "lang", "tokenizer")
BUCKETS = 32
ENTRIES = "bucket int, doc_id long, source string, lang string, tokenizer string, tokens long, sign int"
ROLLUP = "source string, lang string, tokenizer string, documents long, tokens long"


@lru_cache(maxsize=1)
def _encoding(ranks: bytes) -> tiktoken.Encoding:
    pairs = (line.split() for line in ranks.splitlines() if line)
    return tiktoken.Encoding("ranks", pat_str=PATTERN, special_tokens={},
                             mergeable_ranks={base64.b64decode(token): int(rank) for token, rank in pairs})


def count_tokens(encoding: tiktoken.Encoding, text: str) -> int:
    n, start = 0, 0
    for run in LONG_SPACE.finditer(text):
        end = run.end() - (run.end() < len(text))
        n += len(encoding.encode_ordinary(text[start:run.start()]))
        n += len(encoding._encode_single_piece(text[run.start():end]))
        start = end
    return n + len(encoding.encode_ordinary(text[start:]))


def _count(shared):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = _encoding(shared.value)
        for batch in batches:
            tokens = [count_tokens(encoding, text.as_py() or "") for text in batch.column("text")]
            names = [n for n in batch.schema.names if n != "text"]
            yield pa.RecordBatch.from_arrays([*[batch.column(n) for n in names], pa.array(tokens, pa.int64())],
                                             names=[*names, "tokens"])
    return run


def _commits(spark: SparkSession, store: str) -> list:
    """``path, batch, tokenizer`` of every commit so far."""
    if not path_exists(spark, f"{store}/commits"):
        return []
    return spark.read.schema("path string, batch string, tokenizer string").option("recursiveFileLookup", "true").parquet(
        f"{store}/commits").collect()


def earlier_entries(spark: SparkSession, store: str, commits: list, tokenizer: str, buckets: list[int]) -> DataFrame:
    """A tokenizer's committed entries in the given buckets."""
    paths = [c.path for c in commits if c.tokenizer == tokenizer]
    if not paths:
        return spark.createDataFrame([], ENTRIES)
    return (spark.read.schema(f"{ENTRIES}, path string").parquet(f"{store}/entries")
            .where(F.col("path").isin(paths) & F.col("bucket").isin(buckets)).drop("path"))


def commit_changes(changes: DataFrame, store: str, batch: str, ranks_path: str) -> bool:
    """Apply a batch of changes to a tokenizer's totals in ``store``; False if they have the batch already.

    ``changes`` holds ``doc_id, source, lang, text`` and, where documents can go, a boolean
    ``deleted``; other columns are ignored.  A known doc_id is revised, an unknown one
    added.  A null text has no tokens; null sources and languages are groups of their own.
    Of rows repeated under one doc_id one counts, and rows without a doc_id are left out.
    The tokenizer is named by its rank file; each tokenizer has entries of its own.
    """
    spark = changes.sparkSession
    tokenizer = os.path.basename(ranks_path).removesuffix(".tiktoken")
    known = lambda commits: any((c.batch, c.tokenizer) == (batch, tokenizer) for c in commits)
    if known(_commits(spark, store)):
        return False
    with open(ranks_path, "rb") as ranks:
        shared = spark.sparkContext.broadcast(ranks.read())
    deleted = F.coalesce("deleted", F.lit(False)) if "deleted" in changes.columns else F.lit(False)
    texts = changes.where("doc_id is not null").select(
        F.col("doc_id").cast("long"), "source", "lang", deleted.alias("deleted"), F.when(~deleted, F.col("text")).alias("text"))
    counted = texts.mapInArrow(_count(shared), "doc_id long, source string, lang string, deleted boolean, tokens long")
    folder = uuid.uuid4().hex
    one = F.min(F.struct("deleted", "source", "lang", "tokens")).alias("row")
    counted.groupBy("doc_id").agg(one).select("doc_id", "row.*").write.parquet(f"{store}/{folder}/counted")
    counted = spark.read.parquet(f"{store}/{folder}/counted").withColumn(
        "bucket", F.pmod(F.xxhash64("doc_id"), F.lit(BUCKETS)).cast("int"))
    buckets = [r.bucket for r in counted.select("bucket").distinct().collect()]
    new = counted.where("not deleted").select("bucket", "doc_id", "source", "lang", F.lit(tokenizer).alias("tokenizer"), "tokens",
                                              F.lit(1).alias("sign"))
    while not known(commits := _commits(spark, store)):
        replaced = (earlier_entries(spark, store, commits, tokenizer, buckets)
                    .join(counted.select("doc_id"), "doc_id", "left_semi")
                    .groupBy("bucket", "doc_id", *KEYS, "tokens").agg((-F.sum("sign")).cast("int").alias("sign")).where("sign != 0"))
        path = f"{folder}-{len(commits)}"
        new.unionByName(replaced).repartition("bucket").write.partitionBy("bucket").parquet(
            f"{store}/entries/path={path}")
        written = spark.read.schema(ENTRIES).parquet(f"{store}/entries/path={path}")
        (written.groupBy(*KEYS).agg(F.sum("sign").alias("documents"), F.sum(F.col("sign") * F.col("tokens")).alias("tokens"))
         .write.parquet(f"{store}/rollups/{path}"))
        if not path_exists(spark, f"{store}/commits/{len(commits)}"):   # else another batch came in between
            spark.createDataFrame([(path, batch, tokenizer)], "path string, batch string, tokenizer string").coalesce(1).write.mode(
                "errorifexists").parquet(f"{store}/commits/{len(commits)}")
            return True
    return False


def totals(spark: SparkSession, store: str) -> DataFrame:
    """Documents and tokens by source, language and tokenizer over all committed batches."""
    paths = [f"{store}/rollups/{c.path}" for c in _commits(spark, store)]
    return (spark.read.schema(ROLLUP).parquet(*paths).groupBy(*KEYS)
            .agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens")).where("documents != 0"))


def document_token_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Token totals of all documents, committed as the first batch of a new store."""
    store = run_folder(spark, "token-totals")
    documents = spark.read.parquet(f"{source_dir}/documents.parquet")
    commit_changes(documents, store, "documents", os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE))
    return totals(spark, store)
