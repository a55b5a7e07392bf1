"""Document-term matrix of a corpus in compressed sparse rows, with one dictionary for all shards.

A shard holds some megabytes of text.  Its words are first numbered within the shard; only
each shard's list of distinct words then meets the dictionary, not every word of every text.
Lists of words travel as one text: words hold no white space.  Lists of numbers travel as
the buffers that numpy reads.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.session import Stages

SHARD_BYTES = 8 << 20

_split = pc.ascii_split_whitespace


def _batch(**columns: pa.Array | list) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c) if isinstance(c, list) else c for c in columns.values()], names=list(columns))


def _rows(values: pa.Array, ends: np.ndarray) -> pa.ListArray:
    """Cuts ``values`` into lists that stop at ``ends``."""
    return pa.ListArray.from_arrays(pa.array(np.append(0, ends), pa.int32()), values)


def _shard(rows: pa.Array, texts: pa.Array) -> pa.RecordBatch:
    split = _split(texts)
    words = split.flatten().dictionary_encode()
    term = words.indices.to_numpy()
    real = pc.not_equal(words.dictionary, "").to_numpy(zero_copy_only=False)   # white space at an end leaves an empty word
    keys = np.repeat(np.arange(len(texts)) << 32, split.value_lengths().to_numpy())
    if len(term):
        keys |= (np.cumsum(real) - 1)[term] & 0xFFFFFFFF
    if not real.all():
        keys = keys[real[term]]
    keys.sort()
    first = np.flatnonzero(np.diff(keys, prepend=-1))
    counts = np.diff(np.append(first, len(keys))).astype(np.int32)
    keys = keys[first]
    starts = np.searchsorted(keys >> 32, np.arange(len(texts) + 1))
    distinct = words.dictionary.filter(pa.array(real))
    return _batch(rows=_rows(rows, [len(rows)]), starts=[starts.tobytes()], counts=[counts.tobytes()],
                  terms=[(keys & 0xFFFFFFFF).astype(np.int32).tobytes()],
                  words=pc.binary_join(_rows(distinct, [len(distinct)]), " "))


def _shards(describe: Callable[[pa.StringArray], list[pa.Array]]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pc.fill_null(batch.column("text"), "")
            rows = [*batch.column("row").flatten(), *describe(texts)]
            rows = pa.StructArray.from_arrays(rows, names=[f"c{i}" for i in range(len(rows))])
            ends = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)
            cuts = np.flatnonzero(np.diff(ends // SHARD_BYTES, prepend=0, append=-1))
            for start, end in zip(np.append(0, cuts), np.append(cuts, batch.num_rows)):
                if end > start:
                    yield _shard(rows.slice(start, end - start), texts.slice(start, end - start))
    return run


def _deal(buckets: int):
    """Each shard's words by bucket, with their numbers in the shard."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard, text in zip(batch.column("shard"), batch.column("words")):
                if not len(text.as_buffer()):
                    continue
                words = _split(pa.array([text])).values
                bucket = (pd.util.hash_array(words.to_numpy(zero_copy_only=False), categorize=False) % buckets).astype(np.int64)
                order = np.argsort(bucket, kind="stable")
                ends = np.append(np.flatnonzero(np.diff(bucket[order])) + 1, len(order))
                yield _batch(bucket=pa.array(bucket[order][ends - 1]), shard=pa.array(np.full(len(ends), shard.as_py())),
                             places=_rows(pa.array(order.astype(np.int32)), ends),
                             words=pc.binary_join(_rows(words.take(pa.array(order)), ends), " "))
    return run


def _numbered(key: tuple, table: pa.Table, buckets: int) -> tuple[pa.Table, pa.ListArray, pa.DictionaryArray, np.ndarray]:
    """The words of one bucket, numbered in an order that doesn't depend on how its rows arrive."""
    table = table.sort_by("shard").combine_chunks()
    split = _split(table.column("words").chunk(0))
    words = split.flatten().dictionary_encode()
    return table, split, words, np.arange(len(words.dictionary)) * buckets + key[0].as_py()


def _terms(buckets: int):
    def run(key: tuple, table: pa.Table) -> pa.Table:
        table, split, words, terms = _numbered(key, table, buckets)
        own = pa.ListArray.from_arrays(split.offsets, pa.array(terms[words.indices.to_numpy()]))
        return pa.table({"shard": table.column("shard"), "places": table.column("places"), "terms": own})
    return run


def _dictionary(buckets: int):
    def run(key: tuple, table: pa.Table) -> pa.Table:
        _, _, words, terms = _numbered(key, table, buckets)
        return pa.table({"word": words.dictionary, "term": terms})
    return run


def _encode(shard: pa.Table, numbers: pa.Table) -> pa.Table:
    """Replaces a shard's own word numbers by those of the dictionary; a shard without words has none."""
    known = np.zeros(sum(len(c.values) for c in numbers.column("places").chunks), np.int64)
    for places, terms in zip(numbers.column("places").chunks, numbers.column("terms").chunks):
        known[places.flatten().to_numpy()] = terms.flatten().to_numpy()
    starts, counts, terms = (np.frombuffer(shard.column(name)[0].as_buffer(), kind) for name, kind in (
        ("starts", np.int64), ("counts", np.int32), ("terms", np.int32)))
    sums = np.diff(np.append(0, np.cumsum(counts, dtype=np.int64))[starts])
    return pa.table({"rows": shard.column("rows"), "starts": shard.column("starts"), "counts": shard.column("counts"),
                     "terms": [known[terms].tobytes()], "sums": _rows(pa.array(sums), [len(sums)]),
                     "entries": _rows(pa.array(np.diff(starts)), [len(sums)])})


def term_matrix(documents: DataFrame, row: Column, stages: Stages, describe: Callable = lambda texts: [],
                description: str = "") -> tuple[DataFrame, DataFrame]:
    """The matrix's shards and its dictionary (``word, term``).

    Words are what stands between ASCII white space; case counts.  ``row`` is a struct kept
    for each document, whatever its values; ``describe`` may add to it what it finds in the
    texts, in the fields that ``description`` names.  A shard has ``rows``, and for row ``i`` the
    entries ``starts[i]`` to ``starts[i + 1]`` of ``terms`` and ``counts``: buffers of 64-bit,
    64-bit and 32-bit integers.  ``sums`` and ``entries`` hold each row's sum and number of
    entries.  A null or empty text is a row without entries.  Terms are unique numbers, with
    gaps.
    """
    rows = documents.select(row.alias("row"), "text")
    fields = ", ".join(filter(None, [rows.schema["row"].dataType.simpleString()[len("struct<"):-1], description]))
    kind = f"rows array<struct<{fields}>>, starts binary, counts binary, terms binary"
    shards = stages.save(rows.mapInArrow(_shards(describe), kind + ", words string").withColumn("shard", F.monotonically_increasing_id()))
    # As many buckets as shards: each then holds about as many words as a shard.
    buckets = max(1, shards.count())
    words = shards.select("shard", "words").mapInArrow(
        _deal(buckets), "bucket long, shard long, places array<int>, words string").groupBy("bucket")
    numbers = words.applyInArrow(_terms(buckets), "shard long, places array<int>, terms array<long>")
    matrix = shards.drop("words").groupBy("shard").cogroup(numbers.groupBy("shard")).applyInArrow(
        _encode, kind + ", sums array<long>, entries array<long>")
    return matrix, words.applyInArrow(_dictionary(buckets), "word string, term long")


def row_totals(matrix: DataFrame) -> DataFrame:
    """Each row's sum and number of entries: ``row, words, distinct_words``."""
    return matrix.select(F.explode(F.arrays_zip(
        F.col("rows").alias("row"), F.col("sums").alias("words"), F.col("entries").alias("distinct_words"))).alias("r")).select("r.*")
