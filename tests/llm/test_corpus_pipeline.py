"""The whole preparation of documents, with columns named like those that its stages use themselves."""

import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline

WORDS = """the and of to in a is that it for was on are as with they be at one have this from or had by word but what some we
can out other were all there when up use your how said an each she which do their time if will way about many then them write
would like so these her long make thing see him two has look more day could go come did number sound no most people my over
know water than call first who may down side been now find""".split()
CLASHING = ["left", "cut", "dimension", "epochs", "rest", "place", "range", "start", "budget", "capacity", "_node", "_keys",
            "_size", "leaf", "tokens", "words", "fingerprint", "component_id", "score", "statistics", "matches", "row", "row_id"]


def test_pipeline_keeps_clean_documents_and_any_columns(spark, scratch_dir):
    rng = np.random.default_rng(5)
    good = [" ".join(rng.choice(WORDS, 80)) + "." for _ in range(120)]
    bad = [" ".join(w.upper() + "!!" for w in rng.choice(WORDS, 80)) for _ in range(40)]
    passage = " ".join(rng.choice(WORDS, 30))
    texts = good + bad + [good[0], good[0] + " again", f"{good[1]} {passage} {good[2]}"]
    documents = spark.createDataFrame([(n, t, "en" if n % 3 else "de", f"s{n % 4}", len(t)) for n, t in enumerate(texts)],
                                      "doc_id long, text string, lang string, source string, n_chars long")
    documents.select("*", *[F.lit(f"own {c}").alias(c) for c in CLASHING]).write.parquet(f"{scratch_dir}/documents.parquet")
    spark.createDataFrame([(n, int(n < 120), 0) for n in range(160)], "doc_id long, quality int, toxic int").write.parquet(
        f"{scratch_dir}/labels.parquet")
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    got = corpus_pipeline.run(spark, scratch_dir).collect()
    # Low quality, the two copies and the document with the benchmark passage go; everything else stays.
    assert {r.doc_id for r in got} == set(range(120))
    assert all(r[c] == f"own {c}" for r in got for c in CLASHING)
    assert {r.shard for r in got} <= set(range(8))
