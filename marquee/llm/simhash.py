"""Near-duplicate documents by SimHash and a binary trie self-join.

A document's 64-bit fingerprint takes, bit by bit, the majority of its shingles' hashes.
Fingerprints within the bit budget are linked, and linked documents form a group.

The self-join walks a binary trie of the fingerprints from pairs of nodes to pairs of
their children, adds up the bits in which the prefixes differ and leaves a pair once the
budget is exceeded.  To spread it over tasks, the 64 bits are cut into ``BLOCKS`` blocks:
two fingerprints within the budget agree in at least ``BLOCKS`` minus budget of them.  For
every such choice of blocks the fingerprints that agree there form a trie of their own.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.components import connected
from marquee.session import Stages

SHINGLE_WORDS = 4
MAX_BITS = 4
HASH_SEED = 42
BLOCKS = 6
# Fingerprints of one trie that a task compares at a time; larger tries are cut into pairs of parts.
PART_FINGERPRINTS = 1024
# Pairs of trie nodes held at a time.
NODE_PAIRS = 4_000_000
SHINGLES_AT_ONCE = 1 << 16

LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of a text's word shingles, repeats included; zero without words.

    Words are separated by ASCII white space and A-Z count as a-z.  A text with fewer
    words than a shingle is hashed whole.  A bit is set if more than half the hashes have it.
    """
    words = (text or "").encode().translate(LOWER).split()
    if not words:
        return 0
    joined, digest = b" ".join(words), xxhash.xxh64_digest
    if len(words) <= shingle_words:
        return xxhash.xxh64_intdigest(joined, HASH_SEED)
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(sizes + 1) - 1
    starts, ends = (ends - sizes)[:1 - shingle_words or None], ends[shingle_words - 1:]
    votes = np.zeros(64, np.int64)
    for at in range(0, len(starts), SHINGLES_AT_ONCE):
        own = slice(at, at + SHINGLES_AT_ONCE)
        hashes = b"".join([digest(joined[a:b], HASH_SEED) for a, b in zip(starts[own].tolist(), ends[own].tolist())])
        votes += np.unpackbits(np.frombuffer(hashes, np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * votes > len(starts)).tobytes(), "big")


def _fingerprints(shingle_words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.fromiter((fingerprint(t.as_py(), shingle_words) for t in batch.column("text")),
                                 np.uint64, batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(prints.view(np.int64))],
                                             names=["doc_id", "bits"])
    return run


def _children(prefixes: np.ndarray, group: np.ndarray) -> np.ndarray:
    """Where a new trie node starts among sorted prefixes."""
    return np.flatnonzero(np.concatenate(([True], (prefixes[1:] != prefixes[:-1]) | (group[1:] != group[:-1]))))


def trie_links(group: np.ndarray, prints: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of fingerprints of one group that differ in at most ``max_bits`` bits.

    Both arrays are sorted by group and fingerprint, without repeats.  Each group is the
    root of a trie that is walked eight bits at a time.
    """
    starts = _children(np.zeros_like(prints), group)
    left = right = np.arange(len(starts))
    differing = np.zeros(len(starts), np.uint8)
    for shift in range(56, -8, -8):
        prefixes = prints >> np.uint64(shift)
        below = _children(prefixes, group)
        first = np.append(np.searchsorted(below, starts), len(below))
        value = (prefixes[below] & np.uint64(255)).astype(np.uint8)
        n_left, n_right = first[left + 1] - first[left], first[right + 1] - first[right]
        n = n_left * n_right
        pair = np.repeat(np.arange(len(n)), n)
        place = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        a, b = first[left][pair] + place // n_right[pair], first[right][pair] + place % n_right[pair]
        bits = differing[pair] + np.bitwise_count(value[a] ^ value[b])
        keep = (bits <= max_bits) & (a <= b)
        left, right, differing, starts = a[keep], b[keep], bits[keep], below
    apart = left != right
    return left[apart], right[apart]


def _stars(ids: np.ndarray, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each linked position's smallest reachable id: as many links as ids, however many pairs there are."""
    low = ids.copy()
    while True:
        before = low.copy()
        np.minimum.at(low, a, low[b])
        np.minimum.at(low, b, low[a])
        if np.array_equal(low, before):
            moved = low != ids
            return ids[moved], low[moved]


def _join_tries(max_bits: int):
    def links(group: np.ndarray, prints: np.ndarray, ids: np.ndarray) -> pa.RecordBatch:
        a, b = _stars(ids, *trie_links(group, prints, max_bits))
        return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []
        for batch in batches:
            # Rows come sorted by trie; the last trie of a batch may go on in the next one.
            rows = [batch.column(c).to_numpy() for c in ("choice", "agreed", "part_a", "part_b", "bits", "id")]
            rows = [np.concatenate(x) for x in zip(held, rows)] if held else rows
            new = np.ones(len(rows[0]), bool)
            new[1:] = np.any([x[1:] != x[:-1] for x in rows[:4]], axis=0)
            begins = np.flatnonzero(new)
            held = [x[begins[-1]:] for x in rows]
            yield from _by_size(begins, new, rows, links)
        if held:
            yield links(np.zeros(len(held[0]), np.int64), held[4].view(np.uint64), held[5])

    def _by_size(begins, new, rows, links):
        group, sizes = np.cumsum(new) - 1, np.diff(begins)
        pairs, at = np.cumsum(sizes.astype(np.int64) ** 2), 0
        while at < len(sizes):
            done = pairs[at - 1] if at else 0
            to = max(at + 1, int(np.searchsorted(pairs, done + NODE_PAIRS, side="right")))
            own = slice(begins[at], begins[to])
            if to - at < begins[to] - begins[at]:
                yield links(group[own], rows[4][own].view(np.uint64), rows[5][own])
            at = to
    return run


def _links(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links between distinct fingerprints (``bits``, ``id``), enough of them to keep every group together."""
    edges = [64 * i // BLOCKS for i in range(BLOCKS + 1)]
    masks = []
    for blocks in combinations(range(BLOCKS), BLOCKS - max_bits):
        mask = sum((1 << edges[b + 1]) - (1 << edges[b]) for b in blocks)
        masks.append(mask - (1 << 64) if mask >> 63 else mask)
    tries = prints.select("id", "bits", F.posexplode(F.array(*[F.lit(m).cast("long") for m in masks])).alias(
        "choice", "mask")).withColumn("agreed", F.col("bits").bitwiseAND(F.col("mask"))).drop("mask")
    large = (tries.groupBy("choice", "agreed").agg(F.count("*").alias("n")).where(F.col("n") > PART_FINGERPRINTS)
             .withColumn("parts", F.ceil(F.col("n") / PART_FINGERPRINTS).cast("int")).drop("n"))
    # A large trie is met in parts: each part joins every other, and itself along the way.
    part = F.pmod(F.xxhash64("bits"), F.col("parts")).cast("int")
    others = F.explode(F.when(F.col("parts").isNull(), F.array(F.lit(0))).otherwise(
        F.sequence(F.lit(0), F.coalesce("parts", F.lit(1)) - 1)))
    dealt = (tries.join(large, ["choice", "agreed"], "left").withColumn("part", F.coalesce(part, F.lit(0)))
             .withColumn("other", others)
             .select("choice", "agreed", F.least("part", "other").alias("part_a"),
                     F.greatest("part", "other").alias("part_b"), "bits", "id"))
    trie = ["choice", "agreed", "part_a", "part_b"]
    # Sorted as unsigned numbers, so that prefixes lie together.
    unsigned = F.col("bits").bitwiseXOR(F.lit(-2**63))
    return dealt.repartition(*trie).sortWithinPartitions(*trie, unsigned).mapInArrow(_join_tries(max_bits), "a long, b long")


def near_duplicates(documents: DataFrame, stages: Stages, shingle_words: int = SHINGLE_WORDS,
                    max_bits: int = MAX_BITS) -> DataFrame:
    """Each document's fingerprint and group: ``doc_id, bits, component_id``.

    Reads ``doc_id`` and ``text``; other columns are ignored.  ``component_id`` is the
    smallest doc_id that links of at most ``max_bits`` bits lead to, the document's own
    included.  Null and empty texts have fingerprint zero and are linked like any other.
    Repeated rows are each returned; rows without a doc_id are left out.
    """
    own = documents.where("doc_id is not null").select(F.col("doc_id").cast("long"), "text")
    prints = stages.save(own.mapInArrow(_fingerprints(shingle_words), "doc_id long, bits long"))
    distinct = stages.save(prints.groupBy("bits").agg(F.min("doc_id").alias("id")))
    found = stages.save(_links(distinct, max_bits))
    groups = connected(found, stages)
    named = distinct.join(groups, "id", "left").select("bits", F.coalesce("component", "id").alias("component_id"))
    return prints.join(named, "bits").select("doc_id", "bits", "component_id")


def keep_one_of_each(documents: DataFrame, stages: Stages) -> DataFrame:
    """One row of each group of near duplicates, that of the smallest doc_id.

    Rows are told apart by a number of their own, so repeated rows and rows without a
    doc_id are near duplicates like any others.
    """
    row = "_row"
    while row in documents.columns:
        row = f"_{row}"
    # Written once, as the numbers may differ when the rows are computed again.
    numbered = stages.save(documents.withColumn(row, F.monotonically_increasing_id()))
    groups = near_duplicates(numbered.select(F.col(row).alias("doc_id"), "text"), stages)
    ids = numbered.select(F.col(row), F.col("doc_id").alias("id"))
    first = F.min(F.struct(F.col("id").isNull().alias("unnamed"), "id", row))
    kept = groups.join(ids, F.col("doc_id") == F.col(row)).groupBy("component_id").agg(first.alias("first"))
    return numbered.join(kept.select(F.col(f"first.{row}")), row, "left_semi").select(documents.columns)


def document_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    documents = spark.read.parquet(f"{source_dir}/documents.parquet")
    found = near_duplicates(documents, Stages(spark, "near-duplicates"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")
