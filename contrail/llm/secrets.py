"""Secrets in every version of every text, scanned once per content.

Texts are addressed by the SHA-256 of their content, so copies, renamed files
and unchanged versions share one blob. A ledger remembers which versions of
which rules have read a blob; a scan reads only pairs that the ledger lacks
and its findings are joined back to every row that holds the blob.

All work is done by Spark's own functions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contrail.llm.common import bound, merged_spans, replace_spans, running, text_apart, with_text


@dataclass(frozen=True)
class Rule:
    """A pattern for one kind of secret; raise ``version`` with any change.

    ``least`` is the fewest characters that ``group`` needs to count.
    """
    kind: str
    pattern: str
    version: int = 1
    group: int = 0
    least: int = 0

    @property
    def name(self) -> str:
        return f"{self.kind}@{self.version}"


RULES = (
    Rule("assign", r"""((?i)password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
         group=2, least=8),
    Rule("access", r"AKIA[A-Z0-9]{12,}"),
    Rule("hex", r"[0-9a-f]{32,}"),
)

SPANS = "array<struct<start:int,end:int>>"
LEDGER = "blob string, scanned array<string>, secrets array<struct<rule:string,start:int,end:int>>"


def _spans(text: Column, matches: Column, rule: Rule) -> Column:
    """Where the matches of a rule lie in the text, in code points."""
    gaps = F.split(text, rule.pattern, -1)
    values = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(rule.group)) if rule.group else matches
    sizes = F.transform(F.arrays_zip(matches.alias("m"), F.slice(gaps, 1, F.size(matches)).alias("g"), values.alias("v")), lambda p: F.struct(
        F.length(p["g"]).alias("gap"), F.length(p["m"]).alias("match"), F.length(p["v"]).alias("value")))

    def placed(all_: Column) -> Column:
        ends = running(F.transform(all_, lambda p: p["gap"] + p["match"]), lambda a, b: a + b)
        spans = F.zip_with(all_, ends, lambda p, end: F.when(p["value"] >= rule.least, F.struct(
            (end - p["match"]).alias("start"), end.alias("end"))))
        return F.filter(spans, lambda s: s.isNotNull())

    return bound(sizes, placed)


def _found_by(rule: Rule) -> Column:
    spans = F.when(F.size(rule.kind) > 0, _spans(F.col("text"), F.col(rule.kind), rule))
    return F.transform(F.coalesce(spans, F.expr(f"cast(array() as {SPANS})")), lambda s: F.struct(
        F.lit(rule.name).alias("rule"), s["start"].alias("start"), s["end"].alias("end")))


def scan_blobs(versions: DataFrame, ledger: DataFrame | None = None, rules: tuple[Rule, ...] = RULES,
               text_column: str = "text") -> DataFrame:
    """New ledger rows for what the ledger hasn't seen.

    Returns ``blob`` (SHA-256 of the text, hex), ``scanned`` (names of the
    rules that read it now) and ``secrets`` (structs of rule name, start and
    end). Append them to the ledger. Null texts count as empty.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    blobs = versions.select(F.sha2(text, 256).alias("blob"), text.alias("text")).groupBy("blob").agg(
        F.first("text").alias("text"))
    names = F.array(*[F.lit(r.name) for r in rules])
    if ledger is None:
        blobs = blobs.withColumn("scanned", names)
    else:
        seen = ledger.select("blob", F.explode("scanned").alias("rule")).groupBy("blob").agg(
            F.collect_set("rule").alias("seen"))
        blobs = blobs.join(seen, "blob", "left").withColumn(
            "scanned", F.array_except(names, F.coalesce("seen", F.expr("cast(array() as array<string>)"))))
        blobs = blobs.where(F.size("scanned") > 0)
    none = F.expr("cast(array() as array<string>)")
    for r in rules:
        matches = F.regexp_extract_all("text", F.lit(r.pattern), F.lit(0))
        blobs = blobs.withColumn(r.kind, F.when(F.array_contains("scanned", r.name), matches).otherwise(none))
    return blobs.select("blob", "scanned", F.concat(*[_found_by(r) for r in rules]).alias("secrets"))


def find_secrets(versions: DataFrame, ledger: DataFrame | None = None, rules: tuple[Rule, ...] = RULES,
                 text_column: str = "text") -> DataFrame:
    """``versions`` with ``secrets``: structs of ``kind``, ``start`` and ``end``.

    They are sorted by start, then in the order of the rules, and count code
    points with an exclusive end. Rows that ``ledger`` covers aren't read
    again. Null and empty texts have none; repeated rows all get their
    findings; an existing column ``secrets`` is replaced.
    """
    entries = scan_blobs(versions, ledger, rules, text_column)
    if ledger is not None:
        entries = entries.unionByName(ledger)
    return _with_findings(versions, entries, rules, text_column)


def find_secrets_once(versions: DataFrame, ledger_path: str, rules: tuple[Rule, ...] = RULES,
                      text_column: str = "text") -> DataFrame:
    """What :func:`find_secrets` returns, with a ledger kept at ``ledger_path``.

    The ledger is made if there is none. Findings in texts that it lacks are
    appended to it first; a run cut short adds nothing, and findings that two
    runs add at the same time count once.
    """
    spark = versions.sparkSession
    spark.createDataFrame([], LEDGER).write.mode("ignore").parquet(ledger_path)
    stored = lambda: spark.read.schema(LEDGER).parquet(ledger_path)
    scan_blobs(versions, stored(), rules, text_column).write.mode("append").parquet(ledger_path)
    return _with_findings(versions, stored(), rules, text_column)


def _with_findings(versions: DataFrame, ledger: DataFrame, rules: tuple[Rule, ...], text_column: str) -> DataFrame:
    """``versions`` with the secrets that ``ledger`` lists for their texts."""
    entries = ledger.where(F.size("secrets") > 0).dropDuplicates(["blob", "scanned"]).groupBy("blob").agg(
        F.flatten(F.collect_list("secrets")).alias("secrets"))
    entries = entries.select(F.col("blob").alias("__blob"), F.col("secrets").alias("__found"))
    order = F.create_map(*[x for i, r in enumerate(rules) for x in (F.lit(r.name), F.struct(
        F.lit(i).alias("place"), F.lit(r.kind).alias("kind")))])
    ranked = F.array_sort(F.transform(F.filter("__found", lambda s: F.array_contains(F.map_keys(order), s["rule"])), lambda s: F.struct(
        s["start"].alias("start"), order[s["rule"]]["place"].alias("place"), s["end"].alias("end"),
        order[s["rule"]]["kind"].alias("kind"))))
    result = F.transform(ranked, lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end")))
    blob = F.sha2(F.coalesce(F.col(text_column), F.lit("")), 256)
    return (versions.drop("secrets").withColumn("__blob", blob).join(entries, "__blob", "left")
            .withColumn("secrets", F.coalesce(result, F.expr("cast(array() as array<struct<kind:string,start:int,end:int>>)")))
            .drop("__blob", "__found"))


def mask_secrets(docs: DataFrame, text_column: str = "text", mark: str = "[secret]") -> DataFrame:
    """``docs`` with every secret in the text replaced by ``mark``."""
    found = find_secrets(text_apart(docs, text_column))
    text = replace_spans(F.col("text"), merged_spans(F.col("secrets")), mark)
    return with_text(found, text, docs.columns, text_column)
