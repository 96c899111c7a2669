"""Licence scanning by lookup of canonical digests.

Two copies of a licence rarely match byte for byte: case, punctuation, line
breaks, copyright lines and spellings differ. Texts are therefore brought into one
canonical form, hashed whole and joined with the digests of known licences, which
went through the same form. Each document is looked up as a whole and, because
works mostly carry a licence as one line among others, line by line.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockyard.llm.license_texts import KNOWN
from stockyard.llm.simhash import ROW_KEYS, row_keys

LINE_BREAKS = r"\r\n|[\n\r]"
# Words that follow "copyright" in the prose of a licence; any other word is taken for the holder's name.
PROSE = (
    "also and are as by disclaimer doctrines for holder holders if in including interest interests is law laws "
    "license licenses like line more notice notices of on or owner owners ownership patent permission permissions "
    "protection resulting right rights statement statements status that then those to treaty"
).split() + ["the software and"]
# Words of sentences, which no list of years and holders has; text with one of them is not part of a statement.
SENTENCE = "are che est is ist nicht que that was were which you".split()
# What comes after a copyright statement, so that its end is known without line breaks.
AFTER_STATEMENT = [
    "permission is hereby granted",
    "permission to use",
    "permission is granted",
    "redistribution and use",
    "this software is provided",
    "licensed under the",
    "everyone is permitted",
    "this program is free software",
    "this program comes with",
    "this library is free software",
    "gnomovision comes with",
    "gnu general public license version",
    "gnu lesser general public license version",
    "gnu affero general public license version",
    "apache license version 2 0 january",
    "mozilla public license version",
    "creative commons legal code",
    "creative commons attribution",
    "attribution 4 0 international",
    "attribution sharealike 4 0 international",
]
GAP = r"[ \n]"
YEAR = r"(?:\d{4}|yyyy|year)\b"
STATEMENT = rf"(?:copyright{GAP}(?!(?:{'|'.join(PROSE).replace(' ', GAP)})\b)\w|c{GAP}{YEAR})"
NEXT = "|".join(AFTER_STATEMENT).replace(" ", GAP)
SENTENCE_WORD = rf"{GAP}(?:{'|'.join(SENTENCE)})\b"
# Statements of any length in canonical lines: those before a known continuation, then those that fill the rest of a line.
# The loops are possessive, so that the work and the stack stay small in long texts.
STATEMENT_BEFORE_TEXT = (
    rf"(?s)(?<![^ \n]){STATEMENT}(?:(?!{GAP}(?:{NEXT}|{STATEMENT})|{SENTENCE_WORD}).)*+{GAP}(?={NEXT}|{STATEMENT})"
)
STATEMENT_LINE = rf"(?m)^(?:{STATEMENT}|all rights reserved)(?:(?!{SENTENCE_WORD})[^\n])*+(?:\n|\z)"
# Spellings that mean the same, as (variant, canonical).
SPELLINGS = [
    ("licence", "license"),
    ("licenced", "licensed"),
    ("sub license", "sublicense"),
    ("noncommercial", "non commercial"),
    ("non infringement", "noninfringement"),
    ("acknowledgement", "acknowledgment"),
    ("authorisation", "authorization"),
    ("organisation", "organization"),
    ("favour", "favor"),
    ("fulfil", "fulfill"),
    ("whilst", "while"),
    ("http", "https"),
]


def spell(words: Column, spellings: list[tuple[str, str]] = SPELLINGS) -> Column:
    return reduce(lambda t, s: F.replace(t, F.lit(f" {s[0]} "), F.lit(f" {s[1]} ")), spellings, words)


def canonical_line(line: Column) -> Column:
    """Lower-case words set apart by single spaces, in canonical spelling."""
    marked = F.replace(F.concat(F.lit(" "), F.lower(line), F.lit(" ")), F.lit("©"), F.lit(" c "))
    return F.trim(spell(F.regexp_replace(marked, r"[^\p{L}\p{N}]+", " ")))


def canonical_lines(text: Column) -> Column:
    """The canonical lines of a text, without those that are empty."""
    lines = F.transform(F.split(F.coalesce(text, F.lit("")), LINE_BREAKS), canonical_line)
    return F.filter(lines, lambda line: line != "")


def canonical_text(lines: Column) -> Column:
    """Canonical lines as one, without copyright statements; where the lines were broken makes no difference."""
    text = F.regexp_replace(F.array_join(lines, "\n"), STATEMENT_BEFORE_TEXT, "")
    words = F.translate(F.regexp_replace(text, STATEMENT_LINE, ""), "\n", " ")
    return F.trim(spell(F.concat(F.lit(" "), words, F.lit(" ")), [s for s in SPELLINGS if " " in s[0]]))


def digest(canonical: Column) -> Column:
    return F.sha2(canonical, 256)


def known_digests(spark: SparkSession, known: Iterable[tuple[str, str]] = KNOWN) -> DataFrame:
    """``digest`` and ``license`` of known (licence, text) pairs, one row per digest."""
    texts = spark.createDataFrame(list(known), "license string, text string")
    whole = digest(canonical_text(canonical_lines(F.col("text"))))
    return texts.groupBy(whole.alias("digest")).agg(F.min("license").alias("license"))


def scan_licenses(docs: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """One row per document: ``doc_id``, ``digest``, ``license``, ``notices``.

    ``digest`` is that of the whole canonical text and ``license`` the known licence
    with that digest, if any; ``notices`` are the licences named by single lines,
    sorted. NULL and empty texts have the digest of the empty text and no licence.
    Repeated rows are returned as often as they occur; other columns are ignored.
    """
    known = known if known is not None else known_digests(docs.sparkSession)
    lines = F.col("lines")
    whole = F.struct(F.lit(True).alias("whole"), digest(canonical_text(lines)).alias("digest"))
    each = F.transform(F.array_distinct(lines), lambda x: F.struct(F.lit(False).alias("whole"), digest(x).alias("digest")))
    looked_up = (
        docs.select("doc_id", *row_keys(F.col("doc_id"), F.col("text")), canonical_lines(F.col("text")).alias("lines"))
        .select("doc_id", *ROW_KEYS, F.explode(F.concat(F.array(whole), each)).alias("part"))
        .select("doc_id", *ROW_KEYS, "part.*")
        .join(known, "digest", "left")
        .where("whole OR license IS NOT NULL")
    )
    return (
        looked_up.groupBy("doc_id", *ROW_KEYS)
        .agg(
            F.max(F.when(F.col("whole"), F.col("digest"))).alias("digest"),
            F.max(F.when(F.col("whole"), F.col("license"))).alias("license"),
            F.array_sort(F.collect_set(F.when(~F.col("whole"), F.col("license")))).alias("notices"),
            F.count_if("whole").alias("rows"),
        )
        .withColumn("row", F.explode(F.sequence(F.lit(1), F.col("rows").cast("int"))))
        .select("doc_id", "digest", "license", "notices")
    )
