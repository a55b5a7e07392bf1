"""The term matrix against counting words, and the filter audit against applying filters one by one."""

import re
from collections import Counter
from itertools import permutations

import numpy as np
from pyspark.sql import functions as F

from marquee.llm import filter_audit, term_matrix
from marquee.session import Stages

SCHEMA = "doc_id long, text string, source string, fails int, good string, words long, row string, shard int"
WORDS = " ".join(f"w{i}" for i in range(60))
TEXTS = [
    None, "", " \t\r\n", WORDS, WORDS, WORDS.upper(), "a b\x0bc\x0cd", "a b   c", "x " * 80, "50% off | now",
    WORDS + " $", "Ein kurzer Satz", "Ein kurzer Satz", "ÄÖÜ " * 20, "long " * 300_000 + "end"]


def _documents(spark, rows):
    return spark.createDataFrame([(i, t, s, 1, "g", 2, "r", 3) for i, t, s in rows], SCHEMA)


def test_matrix_counts_every_word(spark, monkeypatch):
    monkeypatch.setattr(term_matrix, "SHARD_BYTES", 100)   # several shards
    documents = _documents(spark, [(i, t, None) for i, t in enumerate(TEXTS)]).repartition(3)
    matrix, dictionary = term_matrix.term_matrix(documents, F.struct("doc_id"), Stages(spark, "test"))
    words = {r.term: r.word for r in dictionary.collect()}
    got = {}
    for shard in matrix.collect():
        starts, terms, counts = (np.frombuffer(*x) for x in (
            (shard.starts, np.int64), (shard.terms, np.int64), (shard.counts, np.int32)))
        for row, start, end in zip(shard.rows, starts, starts[1:]):
            got[row.doc_id] = {words[t]: n for t, n in zip(terms[start:end], counts[start:end])}
    assert got == {i: dict(Counter(re.findall(r"[^\x20\x09-\x0D]+", t or ""))) for i, t in enumerate(TEXTS)}


def _failed(text, copy):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    rules = {"A": len(words) < 50, "B": 100 * len(set(words)) < 65 * len(words),
             "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text), "D": bool(re.search(r"[#$%&*|]", text)), "E": copy}
    return {name for name, fails in rules.items() if fails}


def _one_by_one(rows, labels):
    """Each order applied filter by filter to the documents that are still there."""
    fails = {i: _failed(t or "", any(j < i and (u or "") == (t or "") for j, u, _ in rows)) for i, t, _ in rows}
    out = {}
    for part in {s or "" for _, _, s in rows}:
        own = {i for i, _, s in rows if (s or "") == part}
        for order in permutations("ABCDE"):
            left = set(own)
            for step, name in enumerate(order, 1):
                hit = {i for i in own if name in fails[i]}
                gone, early = hit & left, hit - left
                left -= gone
                out[part, "".join(order), step] = [
                    len(left), len(gone), len(early), sum(fails[i] == {name} for i in own),
                    sum(labels.get(i, (0, 0))[0] == 1 for i in gone), sum(labels.get(i, (0, 0))[1] == 1 for i in gone)]
        for name in "ABCDE":
            total = sum(v[1] for (p, order, step), v in out.items() if p == part and order[step - 1] == name)
            for (p, order, step), v in out.items():
                if p == part and order[step - 1] == name:
                    v.append(total)
    return out


def test_audit_equals_applying_filters_one_by_one(spark):
    rows = [(10 * i, t, ("web", "books", None, "")[i % 4]) for i, t in enumerate(TEXTS)]
    labels = {10 * i: (i % 2, int(i % 3 == 0)) for i in range(0, len(TEXTS), 2)}
    marks = spark.createDataFrame([(i, q, t) for i, (q, t) in labels.items()] + [(None, 1, 1), (7, None, None)],
                                  "doc_id long, quality int, toxic int")
    got = filter_audit.audit_filters(_documents(spark, rows), marks, Stages(spark, "test")).collect()
    assert {(r.part, r.filter_order, r.step): list(r)[3:] for r in got} == _one_by_one(rows, labels)
    assert len(got) == 3 * 120 * 5


def test_repeated_and_missing_ids(spark):
    rows = [(1, WORDS, "a"), (1, WORDS, "a"), (1, WORDS + " x", "a"), (0, WORDS + " x", "a"), (None, WORDS, "a")]
    got = filter_audit.failed_filters(_documents(spark, rows), Stages(spark, "test")).collect()
    # Only the row whose text a smaller id has too is a copy.
    assert sorted(r.fails for r in got) == [0, 0, 0, 0, 16]


def test_empty_table(spark):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert filter_audit.audit_filters(_documents(spark, []), labels, Stages(spark, "test")).count() == 0
