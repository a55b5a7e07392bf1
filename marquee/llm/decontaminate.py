"""Benchmark decontamination with suffix arrays over the training text.

Each task sorts the word suffixes of its share of the documents and looks up every
suffix of the benchmark by binary search.  Only suffixes that consist of benchmark words
are sorted, as no other can match.  Suffixes of the benchmark that start alike are looked up
once, so that each place of a text has one answer however often a passage repeats.  Words are
compared by hash first and then byte by byte, so every reported match is verbatim.

Words are runs of ASCII letters, digits and characters beyond ASCII; A-Z count as a-z.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

WINDOW = 10
# Bytes of text matched at a time, and characters of the benchmark held by a task at a time.
SLICE_BYTES = 1 << 20
# Longer words are compared one by one.
LONG_WORD = 64
BENCHMARK_CHARS = 16 << 20

LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32
IS_WORD = np.zeros(256, bool)
IS_WORD[ord("0"):ord("9") + 1] = IS_WORD[ord("a"):ord("z") + 1] = IS_WORD[128:] = True
MULTIPLIER = 0x9E3779B97F4A7C15
INVERSE = pow(MULTIPLIER, -1, 2**64)
BYTE_VALUE = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64)


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


POWERS, INVERSE_POWERS = _powers(MULTIPLIER, SLICE_BYTES + 1), _powers(INVERSE, SLICE_BYTES + 1)


@dataclass
class Words:
    """Words of a run of texts: hash, place in the lower-cased bytes, and the text each is from."""
    data: np.ndarray
    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    text: np.ndarray
    counts: np.ndarray


def split_words(texts: list[bytes]) -> Words:
    """Words of all texts, hashed a slice of whole words at a time."""
    data = LOWER[np.frombuffer(b" ".join(texts) + b" ", np.uint8)]
    word = np.concatenate(([False], IS_WORD[data], [False]))
    edges = np.flatnonzero(word[1:] != word[:-1])
    starts, ends = edges[::2], edges[1::2]
    hashes = np.empty(len(starts), np.uint64)
    first = 0
    while first < len(starts):
        last = max(first + 1, int(np.searchsorted(ends, starts[first] + SLICE_BYTES, side="right")))
        begin, stop = int(starts[first]), int(ends[last - 1])
        if stop - begin > SLICE_BYTES:  # a single word longer than a slice
            hashes[first] = xxhash.xxh64_intdigest(data[begin:stop].tobytes())
        else:
            # Polynomial hashes modulo 2^64 from running sums: a word's terms, moved to its start.
            terms = np.cumsum(BYTE_VALUE[data[begin:stop]] * POWERS[:stop - begin], dtype=np.uint64)
            terms = np.concatenate((np.zeros(1, np.uint64), terms))
            a, b = starts[first:last] - begin, ends[first:last] - begin
            hashes[first:last] = (terms[b] - terms[a]) * INVERSE_POWERS[a]
        first = last
    text_ends = np.cumsum([len(t) + 1 for t in texts])
    text = np.searchsorted(text_ends, starts, side="right")
    return Words(data, hashes, starts, ends, text, np.bincount(text, minlength=len(texts)))


def _same(a: Words, a_at: np.ndarray, b: Words, b_at: np.ndarray) -> np.ndarray:
    """Whether each word of ``a`` has the bytes of its partner in ``b``."""
    a_start, b_start, length = a.starts[a_at], b.starts[b_at], (a.ends - a.starts)[a_at]
    same = length == (b.ends - b.starts)[b_at]
    for step in range(min(int(length[same].max(initial=0)), LONG_WORD)):
        on = np.flatnonzero(same & (length > step))
        same[on] = a.data[a_start[on] + step] == b.data[b_start[on] + step]
    for n in np.flatnonzero(same & (length > LONG_WORD)):
        same[n] = np.array_equal(a.data[a_start[n]:a_start[n] + length[n]], b.data[b_start[n]:b_start[n] + length[n]])
    return same


@dataclass
class Benchmark:
    """A block of benchmark items: its vocabulary and, by length, its distinct windows with their items."""
    items: list
    words: Words
    vocabulary: np.ndarray
    examples: np.ndarray   # position of one word for each entry of the vocabulary
    windows: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]]   # sorted keys, where each one's items start, the items


def prepare(items: list[tuple[object, str]], window: int) -> Benchmark:
    words = split_words([(text or "").encode() for _, text in items])
    vocabulary, examples, ranks = np.unique(words.hashes, return_index=True, return_inverse=True)
    # Should two words ever share a hash, the second one matches nothing.
    ranks = np.where(_same(words, np.arange(len(ranks)), words, examples[ranks]), ranks + 1, len(vocabulary) + 1)
    left = np.cumsum(words.counts)[words.text] - np.arange(len(words.text))
    length = np.minimum(words.counts[words.text], window)
    windows = {}
    for size in np.unique(length).tolist():
        at = np.flatnonzero((length == size) & (left >= size))
        keys, which = np.unique(_keys(ranks, at, size), return_inverse=True)
        pairs = np.unique(np.stack((which, words.text[at])), axis=1)
        windows[size] = keys, np.searchsorted(pairs[0], np.arange(len(keys) + 1)), pairs[1]
    return Benchmark([i for i, _ in items], words, vocabulary, examples, windows)


def _keys(ranks: np.ndarray, at: np.ndarray, window: int) -> np.ndarray:
    """The next ``window`` ranks from each position as one sortable byte string."""
    padded = np.concatenate((ranks, np.zeros(window, ranks.dtype))).astype(">u4")
    return np.ascontiguousarray(padded[at[:, None] + np.arange(window)]).view(f"S{4 * window}").ravel()


def find(words: Words, bench: Benchmark) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each length of windows, every place where one occurs and the number of that window."""
    if not len(bench.vocabulary) or not len(words.hashes):
        return
    near = np.minimum(np.searchsorted(bench.vocabulary, words.hashes), len(bench.vocabulary) - 1)
    known = bench.vocabulary[near] == words.hashes
    at = np.flatnonzero(known)
    known[at] = _same(words, at, bench.words, bench.examples[near[at]])
    ranks = np.where(known, near + 1, 0)
    # Words left, from each position, in its run of benchmark words within one text.
    stops = np.flatnonzero(~known | (np.concatenate((words.text[1:], [-1])) != words.text))
    stop = stops[np.searchsorted(stops, np.arange(len(known)))]
    left = stop - np.arange(len(known)) + known[stop]
    for length, (wanted, _, _) in bench.windows.items():
        opens = np.zeros(len(bench.vocabulary) + 2, bool)
        opens[np.frombuffer(wanted.tobytes(), ">u4")[::length]] = True
        at = np.flatnonzero((left >= length) & opens[ranks])
        keys = _keys(ranks, at, length)
        order = np.argsort(keys, kind="stable")
        suffix_array, keys = at[order], keys[order]
        low = np.searchsorted(keys, wanted, side="left")
        n = np.searchsorted(keys, wanted, side="right") - low
        position = suffix_array[np.arange(n.sum()) + np.repeat(low - np.cumsum(n) + n, n)]
        yield length, position, np.repeat(np.arange(len(n)), n)


def longest_matches(words: Words, bench: Benchmark) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Stretches of words that lie in passages of the benchmark: first word and number of words.

    Also the pairs of text and item that share a passage, each once, one pair in each column.
    """
    inside, joined = np.zeros((2, len(words.hashes) + 1), np.int64)   # passages over each word, and over it and the next
    pairs = [np.empty((2, 0), np.int64)]
    for length, position, window in find(words, bench):
        for change, size in ((inside, length), (joined, length - 1)):
            np.add.at(change, position, 1)
            np.add.at(change, position + size, -1)
        _, starts, items = bench.windows[length]
        text, window = np.unique(np.stack((words.text[position], window)), axis=1)
        n = starts[window + 1] - starts[window]
        own = items[np.arange(n.sum()) + np.repeat(starts[window] - np.cumsum(n) + n, n)]
        pairs.append(np.unique(np.stack((np.repeat(text, n), own)), axis=1))
    inside, joined = np.cumsum(inside[:-1]) > 0, np.cumsum(joined[:-1]) > 0
    first = np.flatnonzero(inside & ~np.append(False, joined[:-1])[:len(inside)])
    last = np.flatnonzero(inside & ~joined)
    return first, last + 1 - first, np.unique(np.concatenate(pairs, axis=1), axis=1)


def _benchmark_blocks(benchmark: DataFrame) -> Iterator[list[tuple[str, str]]]:
    """The items in blocks of bounded size, so that none has to hold the whole benchmark."""
    block, chars = [], 0
    for item, text in benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")), "text").toLocalIterator():
        if block and chars + len(text or "") > BENCHMARK_CHARS:
            yield block
            block, chars = [], 0
        block.append((item, text))
        chars += len(text or "")
    yield block


def _slices(texts: pa.Array) -> Iterator[tuple[int, list[bytes]]]:
    """Consecutive texts of about the slice size together; a longer text comes alone."""
    start, own, size = 0, [], 0
    for n, text in enumerate(texts.cast(pa.large_binary())):
        text = text.as_py() or b""
        if own and size + len(text) > SLICE_BYTES:
            yield start, own
            start, own, size = n, [], 0
        own.append(text)
        size += len(text)
    yield start, own


MATCH = pa.list_(pa.struct([("start", pa.int64()), ("n_words", pa.int64())]))


def _joined(a: list[dict], b: list[dict]) -> list[dict]:
    """Stretches of two lists, those that overlap as one."""
    out: list[dict] = []
    for m in sorted(a + b, key=lambda m: m["start"]):
        if out and m["start"] < out[-1]["start"] + out[-1]["n_words"]:
            out[-1]["n_words"] = max(out[-1]["n_words"], m["start"] + m["n_words"] - out[-1]["start"])
        else:
            out.append(dict(m))
    return out


def _match(shared, window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bench = prepare(shared.value, window)
        for batch in batches:
            matches, items, counts = [], [], []
            for _, texts in _slices(batch.column("text")):
                words = split_words(texts)
                start, n_words, (text, item) = longest_matches(words, bench)
                first = np.cumsum(words.counts) - words.counts
                own, found = [[] for _ in texts], [[] for _ in texts]
                for t, a, n in zip(words.text[start].tolist(), (start - first[words.text[start]]).tolist(), n_words.tolist()):
                    own[t].append({"start": a, "n_words": n})
                for t, i in zip(text.tolist(), item.tolist()):
                    found[t].append(bench.items[i])
                matches += own
                items += found
                counts += words.counts.tolist()
            if "matches" in batch.schema.names:
                matches = [_joined(a, b) for a, b in zip(batch.column("matches").to_pylist(), matches)]
                items = [a + b for a, b in zip(batch.column("item_ids").to_pylist(), items)]
            columns = {name: batch.column(name) for name in batch.schema.names}
            columns |= {"n_words": pa.array(counts, pa.int64()), "matches": pa.array(matches, MATCH),
                        "item_ids": pa.array([sorted(set(i)) for i in items], pa.list_(pa.string()))}
            yield pa.RecordBatch.from_pydict(columns)
    return run


def match_benchmark(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """The longest stretches of each document that consist of benchmark passages, and the items these are from.

    Reads ``text`` of ``documents`` and ``item_id, text`` of ``benchmark``.  A passage has
    ``window`` consecutive words of an item, or all words of an item with fewer.  Returns the
    documents' columns with ``n_words``, ``matches`` (start and n_words, in words) and the
    sorted ``item_ids`` added; columns of these names are replaced.  Null and empty texts have
    no words and no matches; repeated rows are matched each; an item without an id has an
    empty one.
    """
    added = ("n_words", "matches", "item_ids")
    out = documents.drop(*added)
    kept = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in out.schema)
    schema = f"{kept}, n_words bigint, matches array<struct<start: bigint, n_words: bigint>>, item_ids array<string>"
    for block in _benchmark_blocks(benchmark):
        out = out.mapInArrow(_match(documents.sparkSession.sparkContext.broadcast(block), window), schema)
    return out


def remove_contaminated(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """The documents that hold no benchmark passage, with their columns as they are."""
    spark = documents.sparkSession
    for block in _benchmark_blocks(benchmark):
        documents = documents.mapInArrow(_clean(spark.sparkContext.broadcast(block), window), documents.schema)
    return documents


def _clean(shared, window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bench = prepare(shared.value, window)
        for batch in batches:
            keep = np.ones(batch.num_rows, bool)
            for start, texts in _slices(batch.column("text")):
                words = split_words(texts)
                for _, position, _ in find(words, bench):
                    keep[start + words.text[position]] = False
            yield batch.filter(pa.array(keep))
    return run


def benchmark_overlap(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per document: its words, those inside benchmark passages, and the items they are from."""
    documents = spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", "text")
    benchmark = spark.read.parquet(f"{source_dir}/benchmark.parquet")
    found = match_benchmark(documents, benchmark)
    covered = F.aggregate("matches", F.lit(0).cast("long"), lambda n, m: n + m["n_words"])
    return found.select("doc_id", "n_words", covered.alias("n_hit"), F.size("item_ids").cast("long").alias("n_items"),
                        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"), (covered > 0).alias("contaminated"),
                        "matches")
