"""Tests that invalid UTF-8 bytes are read as U+FFFD. The corrupted texts are synthetic."""

import pytest
from pyspark.sql.functions import col, posexplode

from keelwatch.llm import bpe, credentials, lines, minhash, quality, simhash, style_tree
from keelwatch.llm.divergence import AuditConfig, audit_sources
from keelwatch.llm.licences import scan_licences
from keelwatch.llm.substrings import dedup_substrings
from keelwatch.llm.vocabulary import load_vocabulary
from tests.helpers import row_multiset, make_df

TEXTS = [
    b"a line with a stray \xff byte, password=made-up",
    b"a line with a stray \xff byte, password=made-up!\nand one that is cut short \xe4\xb8",
    b"a sound text",
    b"A LINE with a stray \xfe byte, password=made-up",
]


def scores(docs):
    labels_df = docs.selectExpr("doc_id", "doc_id % 2 AS quality")
    model = quality.train_quality_model(
        docs, labels_df, training=quality.TrainingConfig(steps=50)
    )
    return docs.select("doc_id", quality.quality_score("text", model))


def main_texts(docs):
    pages_df = docs.selectExpr(
        "doc_id AS page_id", "'//host/' || text AS url", "text AS html"
    )
    return style_tree.extract_main_text(pages_df)


def licences(docs):
    catalogue_df = make_df(
        docs.sparkSession, "licence string, text string", [("Own", "a sound text")]
    )
    return scan_licences(docs, catalogue_df)


OPERATORS = {
    "licences": licences,
    "substrings": lambda docs: dedup_substrings(docs, 3).drop("spans"),
    "sources": lambda docs: audit_sources(
        docs.selectExpr("*", "'' lang", "text source"), AuditConfig(2)
    ),
    "secrets": lambda docs: credentials.redact_secrets(
        docs, credentials.learn_formats(docs)
    ),
    "lines": lambda docs: lines.dedup_lines(docs).selectExpr(
        "doc_id", "size(removed_lines)"
    ),
    "minhash": lambda docs: minhash.drop_near_duplicates(docs).select("doc_id"),
    "simhash": lambda docs: docs.select("doc_id", simhash.fingerprint("text")),
    "bpe": lambda docs: bpe.encode(docs, load_vocabulary()).select(
        "doc_id", posexplode("ids")
    ),
    "quality": scores,
    "pages": main_texts,
}


@pytest.mark.parametrize("operator", OPERATORS.values(), ids=OPERATORS)
def test_invalid_utf8_is_treated_as_replacement_character(spark, operator):
    binary_df = make_df(spark, "doc_id long, text binary", enumerate(TEXTS))
    invalid_df = binary_df.withColumn("text", col("text").cast("string"))
    decoded_texts = (text.decode(errors="replace") for text in TEXTS)
    repaired_df = make_df(spark, "doc_id long, text string", enumerate(decoded_texts))
    assert row_multiset(operator(invalid_df)) == row_multiset(operator(repaired_df))
