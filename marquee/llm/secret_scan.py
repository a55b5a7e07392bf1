"""Secret scanning over an incremental ledger of blobs.

A text is addressed by the SHA-256 of its content, so copies and unchanged versions are
one blob.  The ledger notes which rules, in which version, each blob has been scanned
with and what they found.  A run scans only pairs it has not seen, appends them, and
joins the findings back to every path that holds the blob.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.session import path_exists, run_folder


@dataclass(frozen=True)
class Rule:
    """Leftmost non-overlapping matches of ``pattern`` whose ``group`` has ``min_chars`` or more."""
    kind: str
    version: int
    pattern: str
    group: int
    min_chars: int

    @property
    def key(self) -> str:
        return f"{self.kind}@{self.version}"


# Credential assignments, cloud access key ids, and long runs of lowercase hex digits.
RULES = (
    Rule("assign", 1, r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    Rule("access", 1, r"AKIA[A-Z0-9]+", 0, 16),
    Rule("hex", 1, r"(?<![0-9a-f])[0-9a-f]{32,}", 0, 32),
)

FINDING = "struct<start: long, kind_order: int, kind: string, end: long, rule: string>"
LEDGER = f"blob binary, scanned array<string>, findings array<{FINDING}>"


def _pieces(rule: Rule, order: int) -> Column:
    """A rule's matches in order, each with the length of the text before it since the last match.

    The text after the last match follows as a piece without one, so every scan has a piece.
    """
    pattern = F.lit(rule.pattern)
    zipped = F.arrays_zip(F.split("text", rule.pattern, -1).alias("gap"),
                          F.regexp_extract_all("text", pattern, F.lit(0)).alias("match"),
                          F.regexp_extract_all("text", pattern, F.lit(rule.group)).alias("value"))
    return F.transform(zipped, lambda x, i: F.struct(
        F.lit(order).alias("kind_order"), i.alias("place"), F.length(x["gap"]).cast("long").alias("gap"),
        F.length(x["match"]).cast("long").alias("match"), (F.length(x["value"]) >= rule.min_chars).alias("counts")))


def scan(blobs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Ledger rows for ``blobs`` (blob, text, seen): the findings of every rule not yet in ``seen``."""
    keys = F.array(*[F.lit(r.key) for r in rules])
    due = blobs.withColumn("scanned", F.array_except(keys, "seen"))
    none = F.array().cast("array<struct<kind_order:int,place:int,gap:long,match:long,counts:boolean>>")
    pieces = F.concat(*[F.when(F.array_contains("scanned", r.key), _pieces(r, n)).otherwise(none)
                        for n, r in enumerate(rules)])
    # End of a match: all gaps and matches of its rule up to here.
    so_far = Window.partitionBy("blob", "kind_order").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    placed = (due.where(F.size("scanned") > 0).select("blob", "scanned", F.inline(pieces))
              .withColumn("end", F.sum(F.col("gap") + F.coalesce("match", F.lit(0))).over(so_far)))
    names = [F.array(*[F.lit(x) for x in column])[F.col("kind_order")]
             for column in ([r.kind for r in rules], [r.key for r in rules])]
    finding = F.when(F.col("counts"), F.struct(
        (F.col("end") - F.col("match")).alias("start"), "kind_order", names[0].alias("kind"), "end",
        names[1].alias("rule")))
    return placed.groupBy("blob").agg(F.first("scanned").alias("scanned"),
                                      F.sort_array(F.collect_list(finding)).alias("findings"))


def _known(spark: SparkSession, ledger: str) -> DataFrame:
    """One row per blob of the ledger: every rule it was scanned with and every finding."""
    return (spark.read.schema(LEDGER).parquet(ledger).groupBy("blob")
            .agg(F.flatten(F.collect_list("scanned")).alias("seen"),
                 F.sort_array(F.array_distinct(F.flatten(F.collect_list("findings")))).alias("findings")))


def scan_versions(versions: DataFrame, ledger: str, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Scan the versions' unseen contents, extend the ledger, and return each version with its findings.

    ``versions`` holds ``text`` and any columns that name a version (path, commit, id); a
    null text counts as empty, and repeated rows are each returned.  ``ledger`` is a
    folder; it is created on the first run and only ever appended to, so a repeated run
    scans nothing.  The result has the naming columns, ``blob`` (SHA-256 of the content)
    and ``findings`` of the given rules' versions: start and end in code points, end
    exclusive, sorted by start and then by the order of the rules.  A naming column
    called ``blob`` or ``findings`` is left out.
    """
    spark = versions.sparkSession
    text = F.coalesce("text", F.lit(""))
    blob = F.unhex(F.sha2(text, 256)).alias("blob")
    contents = versions.select(blob, text.alias("text")).groupBy("blob").agg(F.first("text").alias("text"))
    nothing = F.array().cast("array<string>")
    if path_exists(spark, ledger):
        contents = (contents.join(_known(spark, ledger).select("blob", "seen"), "blob", "left")
                    .withColumn("seen", F.coalesce("seen", nothing)))
    else:
        contents = contents.withColumn("seen", nothing)
    scan(contents, rules).write.mode("append").parquet(ledger)
    wanted = F.array(*[F.lit(r.key) for r in rules])
    found = _known(spark, ledger).select(
        "blob", F.filter("findings", lambda f: F.array_contains(wanted, f["rule"])).alias("findings"))
    names = [c for c in versions.columns if c.lower() not in ("text", "blob", "findings")]
    return versions.select(*[F.col(f"`{c}`") for c in names], blob).join(found, "blob", "left")


def document_secrets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Secrets of every document: counts by kind, all spans, and a digest of the spans."""
    documents = spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", "text")
    found = scan_versions(documents, f"{run_folder(spark, 'secret-ledger')}/blobs")
    spans = F.array_join(F.transform("findings", lambda f: F.concat_ws(":", f["kind"], f["start"], f["end"])), ",")
    count = lambda kind: F.size(F.filter("findings", lambda f: f["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *[count(r.kind) for r in RULES], F.sha2(spans, 256).alias("base_sha256"),
                        spans.alias("spans"))
