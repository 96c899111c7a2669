"""Ready-to-run corpus jobs taking ``(spark, folder)`` over a folder of ``<table>.parquet`` files."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockyard.llm import (
    chat_format,
    language_id,
    license_scan,
    mixing,
    packing,
    periodic_runs,
    quality_rank,
    secret_scan,
    simhash,
    spot_signatures,
    token_counts,
    topk_search,
    whitening,
)
from stockyard.sources.tables import read_table

NEIGHBOURS = 20
QUERY_EVERY = 20
CONTEXT_TOKENS = 512
TOKENIZER = "byte_bpe_50k.json"


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 vectors with the highest inner product for every 20th embedding.

    Components are compared as floor(64 * x), so scores are whole numbers.
    """
    whole = topk_search.whole_components(F.col("embedding"))
    vectors = read_table(spark, folder, "embeddings").select(F.col("vec_id").alias("id"), whole.alias("v"))
    found = topk_search.top_k(vectors.where(F.col("id") % QUERY_EVERY == 0), vectors, NEIGHBOURS)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's fingerprint, and its likeness to an edited copy and to the next document.

    The edited copy swaps the second half of the text for the beginning of the next
    document by falling ``doc_id``.
    """
    text = F.coalesce("text", F.lit("")).alias("text")
    docs = read_table(spark, folder, "documents").select("doc_id", text, F.char_length(text).cast("long").alias("n_chars"))
    docs = spot_signatures.with_next(spot_signatures.signatures(docs, "text", "sigs"), ["text", "sigs"])
    half = F.floor(F.col("n_chars") / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), F.col("n_chars").cast("int") - half), F.substring("next_text", F.lit(1), half))
    docs = docs.select("doc_id", "n_chars", "sigs", "next_sigs", edited.alias("edited"))
    return spot_signatures.signatures(docs, "edited", "edited_sigs").select(
        "doc_id",
        "n_chars",
        F.sha2("edited", 256).alias("edited_sha256"),
        spot_signatures.fingerprint(F.col("sigs")).alias("fingerprint"),
        spot_signatures.fingerprint(F.col("edited_sigs")).alias("edited_fingerprint"),
        spot_signatures.likeness(F.col("sigs"), F.col("edited_sigs")).alias("near_edited"),
        spot_signatures.likeness(F.col("sigs"), F.col("next_sigs")).alias("near_next"),
    )


def sized_documents(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``source``, ``length`` in words and ``cluster``, shared by near copies (SimHash)."""
    sized = docs.select("doc_id", "text", "source", mixing.word_count(F.col("text")).alias("length"))
    found = simhash.near_duplicates(sized, carried=["source", "length"])
    return found.select("doc_id", "source", "length", F.col("group").alias("cluster")).checkpoint()


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Documents packed into sequences of 2,048 words, none with two documents of one source or two near copies."""
    return packing.pack(sized_documents(read_table(spark, folder, "documents")))


def document_tokens(spark: SparkSession, folder: str, tokenizer_file: str | None = None) -> DataFrame:
    """Bytes and tokens of each document, and whether it exceeds a context of 512 tokens.

    Without ``tokenizer_file`` the byte-level BPE file in the folder named by the
    environment variable TOKENIZER_DIR is used.
    """
    file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    docs = read_table(spark, folder, "documents")
    counted = docs.select("doc_id", size.alias("n_bytes"), token_counts.token_count(spark, "text", file).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def chat_perspectives(spark: SparkSession, folder: str) -> DataFrame:
    """Every conversation rendered once for each of its participants, with the spans to train on."""
    return chat_format.perspectives(read_table(spark, folder, "conversations"))


def held_out(doc_id: str = "doc_id"):
    """True for the fifth of the documents that no model may learn from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 5 == 0, F.lit(False))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document, by a model trained on four fifths of the labelled ones."""
    docs = read_table(spark, folder, "documents").withColumn("held_out", held_out())
    model = language_id.train(docs.where("NOT held_out"))
    predicted = docs.select("doc_id", "held_out", language_id.language(model).alias("p"))
    return predicted.select("doc_id", "held_out", F.col("p.lang").alias("lang_pred"), "p.score", "p.ambiguous")


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """The known licence each document equals, and those that its lines name."""
    return license_scan.scan_licenses(read_table(spark, folder, "documents"))


def simhash_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's SimHash fingerprint and the smallest ``doc_id`` of its near-duplicate group."""
    found = simhash.near_duplicates(read_table(spark, folder, "documents"))
    fingerprint = F.lower(F.lpad(F.hex("simhash"), 16, "0"))
    return found.select("doc_id", fingerprint.alias("fingerprint"), "component_id")


def quality_weights(labels: DataFrame) -> DataFrame:
    """``doc_id`` and ``quality``: 1 for documents labelled good, 0.5 for poor ones."""
    return labels.where("doc_id IS NOT NULL").groupBy("doc_id").agg(((1 + F.avg("quality")) / 2).alias("quality"))


def mixed_sizes(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """How often a mix takes each row of ``docs`` (doc_id, source, size, ...); unlabelled documents count as middling."""
    weighted = docs.join(quality_weights(labels), "doc_id", "left")
    return mixing.mix(weighted.withColumn("quality", F.coalesce("quality", F.lit(0.75))))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix takes in which sources weigh 1, 2 and 3 in turn."""
    docs = read_table(spark, folder, "documents").select("doc_id", "source", mixing.word_count(F.col("text")).alias("size"))
    mixed = mixed_sizes(docs, read_table(spark, folder, "labels"))
    return mixed.select("doc_id", "source", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def mixed_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs``, each as often as the mix takes it.

    Only ids, sizes and two hashes pass through the mix; the counts are joined back
    to the texts. Repeated rows share the copies drawn for them.
    """
    keys = simhash.row_keys(F.col("doc_id"), F.col("text"))
    sized = docs.select("doc_id", "source", mixing.word_count(F.col("text")).alias("size"), *keys)
    drawn = F.sum("copies").alias("copies")
    counted = mixed_sizes(sized, labels).groupBy(*simhash.ROW_KEYS, "source").agg(drawn).where("copies > 0").alias("c")
    keyed = docs.select(F.struct("*").alias("row"), *keys).alias("d")
    same = [F.col(f"d.{k}") == F.col(f"c.{k}") for k in simhash.ROW_KEYS]
    joined = keyed.join(counted, [*same, F.col("d.row.source").eqNullSafe(F.col("c.source"))])
    once = joined.select("d.*", "c.source", "copies").dropDuplicates([*simhash.ROW_KEYS, "source"])
    return once.select("row", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("row.*")


def secret_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Every key-like string with the chance that it is a secret; values are given as digests only."""
    found = secret_scan.scan_secrets(read_table(spark, folder, "documents"))
    size, value = F.length("value").alias("length"), F.sha2("value", 256).alias("value_sha256")
    return found.select("doc_id", "start", size, value, "score", "is_secret")


def run_summary(docs: DataFrame) -> DataFrame:
    """How each document repeats itself: its number of runs, the longest one, and digests of all runs and of the text without them.

    ``exponent_milli`` says how often the longest run repeats its period, in thousandths.
    """
    found = docs.select("doc_id", periodic_runs.periodic_runs("text").alias("found"))
    found = found.withColumn("top", periodic_runs.longest(F.col("found.runs")))
    line = F.transform("found.runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    listed = F.array_join(F.transform(line, lambda x: F.concat(x, F.lit("\n"))), "")
    return found.select(
        "doc_id",
        F.size("found.runs").cast("long").alias("n_runs"),
        "top.start",
        "top.length",
        "top.period",
        F.expr("1000 * top.length DIV top.period").alias("exponent_milli"),
        F.sha2(listed, 256).alias("runs_sha256"),
        F.sha2("found.collapsed", 256).alias("collapsed_sha256"),
    )


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Each embedding's coordinates along the eight strongest directions, scaled to variance 1.

    Components are compared as floor(1024 * x) + 100000. Embeddings that are NULL or empty,
    hold a NULL or non-finite component or have an unusual length are left out.
    ``deviation`` is the squared distance from the mean times the squared number of
    embeddings, NULL where it exceeds a 64-bit integer.
    """
    whole = F.transform(topk_search.whole_components(F.col("embedding"), 1024.0), lambda x: x + 100_000)
    vectors = read_table(spark, folder, "embeddings").select("vec_id", whole.alias("x")).where("x IS NOT NULL")
    vectors = whitening.same_length(vectors, "x")
    model = whitening.fit(vectors, "x")
    n, sums = F.lit(model.rows).cast("long"), F.array(*[F.lit(int(s)).cast("long") for s in model.sums]).cast("array<long>")
    off = F.zip_with("x", sums, lambda x, s: n * x - s)
    deviation = F.aggregate(off, F.lit(0).cast("long"), lambda a, d: F.try_add(a, F.try_multiply(d, d)))
    explained = F.array(*[F.lit(float(v / model.total_variance)) for v in model.variances]).cast("array<double>")
    found = vectors.select("vec_id", deviation.alias("deviation"), F.posexplode(whitening.whitened(model, "x")).alias("i", "whitened"))
    return found.select(
        "vec_id",
        (F.col("i") + 1).alias("component"),
        n.alias("n"),
        "deviation",
        "whitened",
        F.get(explained, F.col("i")).alias("explained"),
        F.lit(model.identity_error).alias("identity_error"),
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """How good each document is, by a model trained on two thirds of the labelled ones."""
    held = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    docs = read_table(spark, folder, "documents").select("doc_id", "text", held.alias("held_out"))
    labels = read_table(spark, folder, "labels").select("doc_id", "quality")
    described = quality_rank.described(docs.select("doc_id", "held_out", "text"))
    model = quality_rank.fit(described.where("NOT held_out").join(labels, "doc_id"))
    scored = described.select("doc_id", "held_out", quality_rank.described_quality(model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
