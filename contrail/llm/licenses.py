"""Licences in texts, by digests of their canonical form.

Case, punctuation, copyright statements and equivalent spellings are normalised
away. What is left of a whole text, and of each of its paragraphs and lines, is
hashed and joined to the digests of known licences and notices.

All work is done by Spark's own functions.
"""

from __future__ import annotations

import json
from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Spellings that count as the same, as words of the canonical form.
EQUIVALENT = {"licence": "license", "licenced": "licensed", "sublicence": "sublicense", "organisation": "organization",
              "authorised": "authorized", "favour": "favor", "acknowledgement": "acknowledgment", "v2": "version 2",
              "v3": "version 3", "http": "https"}


def license_texts() -> list[tuple[str, str]]:
    """Licence texts and the notices that name a licence, with their SPDX identifiers."""
    lines = files("contrail.llm").joinpath("licenses.jsonl").read_text("utf-8").split("\n")
    return [(row["license"], row["text"]) for row in map(json.loads, filter(None, lines))]


def known_licenses(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(license_texts(), "license string, text string")


#: A copyright statement at the start of a line: up to the end of its sentence, if another follows, or of the line.
#: Initials and titles end no sentence. Wrapped sentences about copyright, and list items (c), are no statements.
COPYRIGHT = (r"(?m)^[^\p{L}\n]*(?:copyright\b(?=.*[\p{L}\p{N}])(?![^\p{L}\n]*(?:notices?|holders?|owners?|laws?|licen[cs]es?|line"
             r"|like|and|or|in|on|is|of|to|also)\b)|©|\(c\) ?(?=[\d\[<]))(?:.*?(?<!\b(?:\p{L}|dr|mr|mrs|ms|prof|st))[.;!?][ \t]+(?=\p{L})"
             r"(?!and\b|all rights reserved)|.*$)|^[^\p{L}\n]*all rights reserved[^\p{L}\n]*$")


def canonical(text: Column) -> Column:
    """The text in canonical form, without copyright statements; only line breaks are kept as marks."""
    plain = F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), COPYRIGHT, "")
    return F.regexp_replace(F.regexp_replace(plain, r"[^\p{L}\p{N}\n]+", " "), r" ?\n ?", "\n")


def _parts(text: Column, ends: str) -> Column:
    return F.filter(F.transform(F.split(text, ends), lambda part: F.trim(F.translate(part, "\n", " "))), lambda part: part != "")


def _respelled(line: Column) -> Column:
    same = F.create_map(*[F.lit(x) for pair in EQUIVALENT.items() for x in pair])
    return F.array_join(F.transform(F.split(line, " "), lambda w: F.coalesce(same[w], w)), " ")


def _digests(text: Column) -> Column:
    """Digests of the whole canonical text, then of its lines and its paragraphs of several lines."""
    lines = _parts(text, "\n+")
    paragraphs = F.array_except(_parts(text, "\n\n+"), lines)
    return F.transform(F.concat(F.array(F.array_join(lines, " ")), lines, paragraphs), lambda part: F.xxhash64(_respelled(part)))


def find_licenses(docs: DataFrame, known: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: its id, ``licenses`` found (ascending) and ``whole``.

    ``whole`` is the licence that the entire text is, or null; ``licenses``
    also has those that one of its paragraphs or lines states. ``known`` has columns
    ``license`` and ``text``. Texts that are null, empty or only marks have
    none. Rows that share an id share what is found.
    """
    table = known.select(canonical(F.col("text")).alias("text"), "license").where(F.col("text").rlike(r"[^\s]")).select(
        F.xxhash64(_respelled(F.array_join(_parts(F.col("text"), "\n+"), " "))).alias("digest"), "license").groupBy(
            "digest").agg(F.min("license").alias("license"))
    digests = docs.select(F.col(id_column).alias("id"), canonical(F.col(text_column)).alias("text")).select(
        "id", F.posexplode(_digests(F.col("text"))).alias("place", "digest"))
    found = digests.join(table, "digest").groupBy("id").agg(
        F.array_sort(F.collect_set("license")).alias("licenses"),
        F.min(F.when(F.col("place") == 0, F.col("license"))).alias("whole"))
    ids = docs.select(F.col(id_column).alias(id_column))
    return ids.join(found, ids[id_column].eqNullSafe(found["id"]), "left").select(
        ids[id_column], F.coalesce("licenses", F.expr("cast(array() as array<string>)")).alias("licenses"), "whole")
