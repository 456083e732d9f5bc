"""Named queries over the table ``documents``: ``(spark, base_dir) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.llm.bpe import encode_documents
from contrail.llm.common import documents
from contrail.llm.decontaminate import find_benchmark_passages
from contrail.llm.divergence import source_divergence
from contrail.llm.fingerprints import add_fingerprint, as_text, likeness, with_next_text
from contrail.llm.language import fit_languages, language_of
from contrail.llm.licenses import find_licenses, known_licenses
from contrail.llm.lm_score import loss_differences, score_documents
from contrail.llm.packing import pack_documents
from contrail.llm.repeats import find_repeats
from contrail.llm.secrets import RULES, find_secrets_once
from contrail.llm.sharding import shard_documents
from contrail.llm.simhash import near_duplicate_groups
from contrail.session import scratch_path
from contrail.sources.tables import read_table


def secret_findings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document: secrets of each kind, their spans, and a digest of the spans."""
    found = find_secrets_once(documents(spark, base_dir).select("doc_id", "text"), scratch_path(spark, "secret-ledger"))
    spans = F.array_join(F.transform("secrets", lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    counts = [F.expr(f"cast(size(filter(secrets, s -> s.kind = '{r.kind}')) as long)").alias(f"n_{r.kind}") for r in RULES]
    return found.select("doc_id", *counts, F.sha2(spans, 256).alias("base_sha256"), spans.alias("spans"))


def simhash_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document: its SimHash fingerprint and the smallest id of its near-duplicates."""
    groups = near_duplicate_groups(documents(spark, base_dir), shingle_words=4, max_bits=4)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def benchmark_hits(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document: words in passages of ten words of the benchmark, and the items they are from."""
    found = find_benchmark_passages(documents(spark, base_dir).select("doc_id", "text"),
                                    read_table(spark, base_dir, "benchmark"), window=10)
    p = found["passages"]
    return found.select("doc_id", p["n_words"].alias("n_words"), p["n_hit"].alias("n_hit"),
                        F.size(p["items"]).cast("long").alias("n_items"),
                        F.sha2(F.array_join(p["items"], ","), 256).alias("items_sha256"),
                        (p["n_hit"] > 0).alias("contaminated"))


def predicted_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document: its predicted language; a quarter of the ids is never trained on."""
    docs = documents(spark, base_dir)
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = fit_languages(docs.where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), language_of(model, F.col("text")).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score",
                        (~F.col("found.accepted")).alias("rejected"))


def packed_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every piece of every document with its place in a sequence of 2048 tokens."""
    return pack_documents(documents(spark, base_dir), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"),
                          capacity=2048, end_id=0)


def document_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document: its place in one of eight shards of nearly equal bytes."""
    dealt = shard_documents(documents(spark, base_dir), shards=8)
    return dealt.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                        F.lit(None).cast("int").alias("grown_shard"))


def document_licenses(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document: the licences that its text or one of its lines states."""
    return find_licenses(documents(spark, base_dir), known_licenses(spark))


def edit_fingerprints(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document: how like its fingerprint is to that of an edited text and of the next document.

    The edit puts the start of the next document, by id, in place of the
    last quarter of the text.
    """
    rows, order = with_next_text(documents(spark, base_dir))
    quarter = F.floor(F.length("text") / 4).cast("int")
    rows = rows.withColumn("edited", F.concat(F.substring("text", F.lit(1), F.length("text") - quarter), F.substring(
        F.coalesce(F.lead("text").over(order), F.lit("")), F.lit(1), quarter)))
    rows = rows.select("id", "range", "guest", "text", "edited", F.length("text").cast("long").alias("n_chars"),
                       F.sha2("edited", 256).alias("edited_sha256"))
    rows = add_fingerprint(rows, F.col("text"), "own").drop("text")
    rows = add_fingerprint(rows, F.col("edited"), "changed").drop("edited")
    rows = rows.withColumn("next", F.lead("own").over(order)).where("not guest")
    return rows.select(F.col("id").alias("doc_id"), "n_chars", "edited_sha256", as_text(F.col("own")).alias("fingerprint"),
                       as_text(F.col("changed")).alias("edited_fingerprint"),
                       likeness(F.col("own"), F.col("changed")).alias("near_edited"),
                       likeness(F.col("own"), F.col("next")).alias("near_next"))


def repeated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document: the bytes in strings of 200 bytes that occur more than once, and a digest of the rest."""
    found = find_repeats(documents(spark, base_dir), length=200)
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return found.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"), "kept_sha256")


def quality_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document: how much more a model of good documents expects it than a model of the rest."""
    docs = documents(spark, base_dir).select("doc_id", "text")
    good = read_table(spark, base_dir, "labels").where("quality = 1 and toxic = 0").select("doc_id").distinct()
    # Labels grow with the corpus, so they are never broadcast.
    marked = docs.join(good.withColumn("good", F.lit(True)).hint("merge"), "doc_id", "left")
    scored = score_documents(docs, loss_differences(marked, F.col("good")))
    return scored.select("doc_id", "lm.n_tokens", "lm.score")


def encoded_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document: digests of its token ids and of what they decode to."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"), "rb") as file:
        coded = encode_documents(documents(spark, base_dir), file.read())
    return coded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))


def differing_sources(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per source of a language: how much it differs from the others, and the terms that it uses more than they do."""
    return source_divergence(documents(spark, base_dir))
