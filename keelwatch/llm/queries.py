"""Predefined corpus queries. Each takes ``(spark, data_dir)`` and runs over full tables."""

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, length, regexp_replace, sha2, trim

from keelwatch.llm import bpe, credentials, lines, minhash, packing, quality, search
from keelwatch.llm.corpus import read_corpus
from keelwatch.llm.divergence import audit_sources
from keelwatch.llm.known_licences import known_licences
from keelwatch.llm.licences import scan_licences
from keelwatch.llm.style_tree import extract_main_text
from keelwatch.llm.substrings import dedup_substrings
from keelwatch.llm.vocabulary import load_vocabulary

SEQUENCE_TOKENS = 1024
END_ID = 0
IS_HELD_OUT = "coalesce(crc32(CAST(doc_id AS string)) % 5 = 0, false)"


def licence_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect licences that match a whole document or are declared in a standalone paragraph or line."""
    return scan_licences(read_corpus(spark, data_dir), known_licences(spark))


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    vocabulary = load_vocabulary()
    encoded = bpe.encode(read_corpus(spark, data_dir), vocabulary).selectExpr(
        "*",
        "CAST(size(ids) AS long) AS n_tokens",
        "sha2(array_join(CAST(ids AS array<string>), ','), 256) AS ids_sha256",
    )
    return bpe.decode(encoded, vocabulary).selectExpr(
        "doc_id", "n_tokens", "ids_sha256", "sha2(text, 256) AS decoded_sha256"
    )


def harmonic_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 1,024-token sequences and return each chunk's position and checksum."""
    chunks = tokenize_and_chunk(read_corpus(spark, data_dir))
    checksum = _crc32("ids").alias("ids_crc32")
    with_checksums = chunks.select("doc_id", "start", "length", checksum, "doc_tokens")
    return packing.pack_chunks(with_checksums, SEQUENCE_TOKENS)


def tokenize_and_chunk(docs: DataFrame) -> DataFrame:
    """Encode documents, append the EOS token and split them into chunks for packing."""
    encoded = bpe.encode_per_batch(docs, load_vocabulary())
    return packing.split_into_chunks(encoded, SEQUENCE_TOKENS, END_ID)


def _crc32(column: str) -> Column:
    @arrow_udf("long")
    def crc32(token_ids: pa.Array) -> pa.Array:
        ends = np.cumsum(token_ids.value_lengths())
        ids_per_row = np.split(token_ids.flatten().to_numpy().astype("<u4"), ends)[:-1]
        return pa.array(map(zlib.crc32, ids_per_row), pa.int64())

    return crc32(column)


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's secrets as ``kind:start:end``, with counts and a digest of rule matches.

    A span covers the full match, so an assignment's span starts at its keyword.
    """
    docs = read_corpus(spark, data_dir)
    findings = credentials.find_secrets(docs, credentials.learn_formats(docs))
    sort_keys = (
        f"s.match_start, s.kind = '{credentials.INFERRED}' AS is_inferred, position"
    )
    span_struct = (
        f"struct({sort_keys}, concat_ws(':', s.kind, s.match_start, s.end) AS name)"
    )

    def build_spans_expr(spans: str) -> str:
        return f"array_join(sort_array(transform({spans}, (s, position) -> {span_struct})).name, ',')"

    def build_count_expr(kind: str) -> str:
        return f"CAST(size(filter(spans, s -> s.kind = '{kind}')) AS long) AS n_{kind}"

    rule_spans_expr = build_spans_expr(
        f"filter(spans, s -> s.kind != '{credentials.INFERRED}')"
    )
    return findings.selectExpr(
        "doc_id",
        *map(build_count_expr, credentials.RULES),
        f"sha2({rule_spans_expr}, 256) AS base_sha256",
        f"{build_spans_expr('spans')} AS spans",
        build_count_expr(credentials.INFERRED),
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with exact and near duplicates of earlier lines removed."""
    deduplicated = lines.dedup_lines(read_corpus(spark, data_dir))
    n_removed_expr = "CAST(size(removed_lines) AS long) AS n_removed"
    return deduplicated.selectExpr("doc_id", "text", "n_lines", n_removed_expr)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score, predicted label and holdout flag."""
    docs = read_corpus(spark, data_dir)
    model = quality.train_quality_model(docs, training_labels(spark, data_dir))
    prediction_expr = f"CAST(score >= {quality.THRESHOLD}D AS int) AS predicted"
    scores = quality.score_quality(docs, model)
    return scores.selectExpr(
        "doc_id", f"{IS_HELD_OUT} AS held_out", "score", prediction_expr
    )


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the labels for the training split; 20% of documents are held out."""
    return read_corpus(spark, data_dir, "labels").filter(f"NOT {IS_HELD_OUT}")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours of every 50th embedding by integer inner product."""
    vectors = search.quantise(read_corpus(spark, data_dir, "embeddings"), scale=256)
    return search.top_k(vectors.filter("vec_id % 50 = 0"), vectors, k=5)


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate component and ``kept`` flag, using 4-word shingles."""
    similarity = minhash.MinHashConfig(shingle_words=4)
    return minhash.find_near_duplicates(read_corpus(spark, data_dir), similarity)


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main content of each web page, removing site boilerplate."""
    extracted = extract_main_text(read_corpus(spark, data_dir, "pages"))
    return extracted.withColumn("n_chars", length("text").cast("long"))


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in duplicated 35-word spans and hash the remaining text."""
    deduplicated = dedup_substrings(read_corpus(spark, data_dir))
    # Skip single spaces: they need no replacement and account for nearly all whitespace.
    normalised_text = trim(regexp_replace("text", r"\s(?:\s+|(?<! ))", " "))
    text_digest = sha2(normalised_text, 256).alias("kept_sha256")
    return deduplicated.select("doc_id", "n_words", "n_removed", text_digest)


def source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each source's divergence from same-language sources and its 50 most distinctive terms."""
    return audit_sources(read_corpus(spark, data_dir))
