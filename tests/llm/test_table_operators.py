"""Vector search, sharding, mixing and chat formatting against plain versions and exact round trips."""

from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import functions as F

from marquee.llm import chat, mixing, sharding, vector_search
from marquee.session import Stages


def _expected(rows, k):
    whole = {}
    for vec, values in rows:
        if values is not None and None not in values and np.isfinite(values).all():
            whole[vec] = [int(np.floor(1024 * float(np.float32(v)))) for v in values]
    out = {}
    for query, values in whole.items():
        scores = sorted((-sum(a * b for a, b in zip(values, other)), vec) for vec, other in whole.items()
                        if vec != query and len(other) == len(values))
        out[query] = [(n + 1, vec, -score) for n, (score, vec) in enumerate(scores[:k])]
    return {q: r for q, r in out.items() if r}


def test_search_equals_all_products(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "SHARD_VECTORS", 60)   # several shards
    rng = np.random.default_rng(2)
    rows = [(n, (rng.normal(size=8) * rng.choice([0.1, 1, 30])).tolist()) for n in range(150)]
    rows += [(200 + n, rows[0][1]) for n in range(40)]   # one very common vector
    rows += [(300, None), (301, [None] * 8), (302, [float("nan")] * 8), (303, [float("inf")] * 8), (304, [1.0, 2.0]),
             (305, [0.0] * 8), (306, [3e5] * 8), (307, [-3e5] * 8), (308, [])]
    vectors = spark.createDataFrame([(i, v, 1) for i, v in rows], "vec_id long, embedding array<float>, score int")
    got = defaultdict(list)
    for r in vector_search.top_products(vectors, vectors, 5).collect():
        got[r.query_id].append((r.rank, r.vec_id, r.score))
    assert {q: sorted(r) for q, r in got.items()} == _expected(rows, 5)
    assert vector_search.top_products(vectors.where("false"), vectors.where("false")).count() == 0


def test_coordinate_pruning_loses_nothing():
    rng = np.random.default_rng(4)
    base = rng.integers(-900, 900, 16)
    vectors = np.concatenate([base + rng.integers(-60, 60, (500, 16)), rng.integers(-900, 900, (1500, 16))])
    vectors = vectors[np.argsort(-np.linalg.norm(vectors, axis=1))]
    ids, queries = np.arange(len(vectors)), np.stack([base, -base, vectors[7]])
    row, score, vec = vector_search.search(np.array([-1, -2, 7]), queries, ids, vectors, 10)
    for q in range(3):
        products = vectors @ queries[q]
        best = sorted((-p, i) for i, p in zip(ids.tolist(), products.tolist()) if not (q == 2 and i == 7))[:10]
        assert [(-s, v) for s, v in zip(score[row == q].tolist(), vec[row == q].tolist())] == best


def test_rows_repeated_under_the_query_id_displace_no_neighbour():
    vectors = np.array([[100, 0]] * 6 + [[99, n] for n in range(6)])
    vectors = vectors[np.argsort(-np.linalg.norm(vectors, axis=1), kind="stable")]
    ids = np.where(vectors[:, 0] == 100, 7, 20 + vectors[:, 1])
    _, score, vec = vector_search.search(np.array([7]), np.array([[100, 1]]), ids, vectors, 3)
    assert list(zip(vec.tolist(), score.tolist())) == [(25, 9905), (24, 9904), (23, 9903)]


DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long, shard string, epoch int"


def _documents(spark, n):
    rows = [(i, None if i % 50 == 7 else "x" * (i * 37 % 400), None if i % 11 == 0 else ["en", "de"][i % 4 == 0],
             "hot" if i % 3 else f"s{i % 5}", None if i % 13 == 0 else i * 37 % 400, "old", 9) for i in range(n)]
    return rows, spark.createDataFrame(rows, DOCUMENTS)


def test_shards_hold_equal_bytes_and_gapless_slots(spark):
    rows, documents = _documents(spark, 900)
    stages = Stages(spark, "test")
    placed = sharding.shard_documents(documents, stages, 5)
    assert placed.columns == [c for c in documents.columns if c != "shard"] + ["shard"]
    size, slots = Counter(), defaultdict(list)
    for r in sharding.number_slots(placed, stages).collect():
        size[r.shard] += len(r.text or "") + 1
        slots[r.shard].append(r.slot)
    assert sorted(size) == list(range(5)) and max(size.values()) - min(size.values()) <= 3 * 400
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    by_target = sharding.shard_documents(documents, stages, target_bytes=60_000).select("shard").distinct().count()
    assert by_target == -(-sum(size.values()) // 60_000)
    assert sharding.shard_documents(documents.where("false"), stages, 8).count() == 0


def test_budgets_fill_siblings_before_other_branches(spark):
    sizes = spark.createDataFrame([("en", "a", 100), ("en", "b", 1000), ("de", "c", 50), ("de", "d", 70)],
                                  "lang string, source string, tokens long")
    share = lambda total: {r.source: round(r.budget) for r in mixing.budgets(
        sizes, float(total), {"lang": {"en": 1.0, "de": 1.0}}, ["lang", "source"], 1).collect()}
    assert share(200) == {"a": 50, "b": 50, "c": 50, "d": 50}
    assert share(220) == {"a": 55, "b": 55, "c": 50, "d": 60}        # c is short: its sibling takes the rest
    assert share(600) == {"a": 100, "b": 380, "c": 50, "d": 70}      # all of de is short: en takes the rest
    assert share(9999) == {"a": 100, "b": 1000, "c": 50, "d": 70}


def test_mixture_takes_prefixes_of_each_epoch(spark):
    rows, documents = _documents(spark, 600)
    mixed = mixing.mix(documents, Stages(spark, "test"), 1.0, {"lang": {"de": 9.0}}, max_epochs=3)
    assert mixed.columns == [c for c in documents.columns if c != "epoch"] + ["epoch"]
    used = defaultdict(list)
    for r in mixed.collect():
        used[r.doc_id].append(r.epoch)
    assert all(sorted(e) == list(range(len(e))) for e in used.values())
    tokens = lambda r: -(-len(r[1] or "") // 4)
    times = defaultdict(set)
    for r in rows:
        if tokens(r):
            times[(r[2], r[3])].add(len(used[r[0]]))
    assert all(max(t) - min(t) <= 1 and max(t) <= 3 for t in times.values())
    total = sum(map(tokens, rows))
    assert 0.9 * total <= sum(tokens(r) * len(used[r[0]]) for r in rows) <= total
    assert mixing.mix(documents.where("false"), Stages(spark, "test")).count() == 0


def test_mixture_by_weights_keeps_every_document(spark):
    weights = {"lang": {"en": 3.0, "de": 1.0}}
    rows = [(n, "x" * 40, "en" if n < 300 else "de", f"s{n % 7 % 3}") for n in range(400)]
    rows += [(400 + n, None, "de", ["s0", "empty"][n % 2]) for n in range(20)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    uses = lambda df: Counter(r.doc_id for r in mixing.mix(df, Stages(spark, "test"), None, weights).collect())
    assert uses(documents) == {r[0]: 1 for r in rows}                  # on target already
    scarce = uses(documents.where("doc_id < 350 or doc_id >= 400"))    # half of de is missing
    assert set(scarce) == {r[0] for r in rows if not 350 <= r[0] < 400}
    assert all(scarce[n] == 1 for n in range(300))
    assert 95 <= sum(scarce[n] for n in range(300, 350)) <= 100


# The messages below are made up for the test; some hold control strings of chat templates.
def test_best_branch_of_each_reply_tree(spark):
    rows = [("t", 1, None, "user", "<|end|> a\\b", 0.0), ("t", 2, 1, "assistant", "[INST] \\", 1.0), ("t", 3, 1, "assistant", "worse", 0.5),
            ("t", 4, 2, "user", None, 1.0), ("t", 5, 3, None, "deeper", 0.6), ("u", 1, 99, "assistant", "</s>", None),
            ("circle", 1, 2, "user", "x", 1.0), ("circle", 2, 1, "user", "y", 1.0)]
    messages = spark.createDataFrame(rows, "tree string, message long, parent long, role string, text string, score double")
    formatted = chat.format_paths(messages, Stages(spark, "test"))
    whole = F.array_join("segments.text", "")
    got = {r.tree: (r.leaf, [(t.role, t.text) for t in r.turns], r.whole)
           for r in formatted.select("tree", "leaf", chat.read_turns(whole).alias("turns"), whole.alias("whole")).collect()}
    assert set(got) == {"t", "u"}
    assert got["t"][:2] == (4, [("user", "<|end|> a\\b"), ("assistant", "[INST] \\"), ("user", "")])
    assert got["u"][1] == [("assistant", "</s>")] and "</s>" not in got["u"][2] and got["t"][2].count("<|end|>") == 3
    both = chat.choose_paths(messages, Stages(spark, "test"), branches=2).groupBy("tree", "leaf").count()
    assert {(r.tree, r.leaf, r["count"]) for r in both.collect()} == {("t", 4, 3), ("t", 5, 3), ("u", 1, 1)}


def test_long_conversation_round_trip(spark):
    turns = [("c", n, "assistant" if n % 2 else "user", f"text {n} <|text|>") for n in range(300)] + [("d", None, None, None)]
    table = spark.createDataFrame(turns, "conv_id string, turn long, role string, text string")
    got = {r.conv_id: r for r in chat.conversation_digests(table, Stages(spark, "test")).collect()}
    assert (got["c"].n_turns, got["d"].n_turns) == (300, 1)
    assert got["c"].loss_chars == sum(len(t[3]) for t in turns if t[2] == "assistant") and got["d"].loss_chars == 0
