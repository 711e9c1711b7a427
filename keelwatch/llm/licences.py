"""Detect licences by the digest of their canonical text.

Two texts are the same licence if they differ only as the SPDX matching guidelines allow: in case,
whitespace, punctuation, comment markers, list numbers, copyright notices and equivalent spellings.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_remove,
    col,
    concat,
    explode,
    expr,
    lit,
    lower,
    posexplode,
    regexp_replace,
    replace,
    sha2,
    size,
    split,
    transform,
    when,
)

from keelwatch.functions.sql import exprs
from keelwatch.llm.corpus import document_key, texts
from keelwatch.operators.joins import broadcast_if_small

# Spelling variants mapped to their canonical form. Applied after spaces and hyphens are removed,
# which already normalises pairs such as "per cent" and "percent".
SPELLINGS = {
    "acknowledgement": "acknowledgment",
    "analogue": "analog",
    "analyse": "analyze",
    "artefact": "artifact",
    "authoris": "authoriz",
    "cancelled": "canceled",
    "catalogue": "catalog",
    "centre": "center",
    "copyrightowner": "copyrightholder",
    "favour": "favor",
    "fulfill": "fulfil",
    "https": "http",
    "judgement": "judgment",
    "labelling": "labeling",
    "labour": "labor",
    "licence": "license",
    "merchantibility": "merchantability",
    "offence": "offense",
    "organis": "organiz",
    "practise": "practice",
    "programme": "program",
    "recognis": "recogniz",
    "utilis": "utiliz",
    "whilst": "while",
    "willful": "wilful",
}

# Leading comment markers and bullet characters.
_LINE_PUNCTUATION = r"[^\pL\pN\n]*"
_LIST_NUMBER = rf"\n{_LINE_PUNCTUATION}(?:\d\d?|[a-zA-Z])[.)][ \t]"
_PUNCTUATION = r"[^\pL\pN]+"
_PARAGRAPH_BREAK = r"\n[^\pL\pN]*\n"

# Components of a copyright notice. Any other text on the same line is part of the licence terms.
_SIGN_OR_YEAR = (
    r"©|\([cC]\)|\d\d(?:\d\d|xx|yy)(?: ?[-–] ?(?:\d+|present))?\b|[<\[]y\w+[>\]]"
)
_CONTACT_INFO = r"<[^<>\n]{0,80}>|\[[^\[\]\n]{0,80}\]|\([^()\s]{0,80}[./@][^()\s]{0,80}\)|[\w.+-]++@\S++"
_LINKING_WORDS = r"(?:(?:&|and|and/or|by|de|der|for|its|of|other|the|van|von)[ \t]++)*+"
_COLLECTIVE_HOLDERS = r"(?:affiliates|authors|contributors|developers|others|team)\b"
_NAME = r"(?:\p{Lu}\.)++|(?:Co|Corp|Inc|Ltd)\.(?=,| and )|[\p{Lu}\p{Lo}](?:[.'’&-]?[\pL\pN])*+"
# A capitalised word followed by a lowercase word starts a sentence and is not part of a name.
_COPYRIGHT_HOLDER = (
    rf"{_LINKING_WORDS}(?:{_COLLECTIVE_HOLDERS}|(?>{_NAME}))"
    rf"(?![ \t]++{_LINKING_WORDS}(?!{_COLLECTIVE_HOLDERS}|{_CONTACT_INFO})\p{{Ll}})"
)
_HANDLE = r"(?:[ \t,]++[\pL\pN_-]++){1,2}+(?=[ \t.\r]*+(?:\n|\z|<))"
_COPYRIGHT_PREFIX = (
    rf"(?:(?i:copyright):?(?:[ \t,]*+(?:{_SIGN_OR_YEAR}))++|©|\([cC]\)(?= *\d{{4}}))(?:{_HANDLE})?"
    rf"|Copyright(?<![\pL\pN][^\pL\pN\n]{{0,8}}Copyright)(?= (?!(?i:holder|owner|notice))\p{{Lu}})"
    rf"(?= {_COPYRIGHT_HOLDER})"
)
_COPYRIGHT_NOTICE = (
    rf"(?=[Cc©(])(?:{_COPYRIGHT_PREFIX})"
    rf"(?:[ \t,]*+(?:{_SIGN_OR_YEAR}|{_COPYRIGHT_HOLDER})|\.?[ \t,]*+(?:{_CONTACT_INFO})){{0,24}}+"
    r"(?:[^\pL\pN]*+(?i:(?:all )?rights reserved))?"
)


def canonicalize_text(text: Column | str) -> Column:
    """Reduce text to the canonical letters and digits used for licence matching."""
    return _normalize_spelling(_strip_copyright_notices(text))


def _strip_copyright_notices(text: Column | str) -> Column:
    return regexp_replace(text, _COPYRIGHT_NOTICE, "")


def _normalize_spelling(text: Column | str) -> Column:
    normalized = regexp_replace(concat(lit("\n"), text), _LIST_NUMBER, "")
    normalized = regexp_replace(
        replace(lower(normalized), lit("&"), lit("and")), _PUNCTUATION, ""
    )
    for variant, canonical in SPELLINGS.items():
        normalized = replace(normalized, lit(variant), lit(canonical))
    return normalized


def canonical_digest(text: Column | str) -> Column:
    """Return the SHA-256 of the canonical text as lowercase hex."""
    return sha2(canonicalize_text(text), 256)


def scan_licences(docs: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Match each document's full text and passages against a ``(licence, text)`` catalogue.

    A ``catalogue`` row may provide a ``digest`` (its :func:`canonical_digest`) instead of a text.

    Returns ``doc_id``; the ``canonical_sha256`` of the full text; ``licence``, if the full text
    matches one; and ``licences``, a sorted, comma-separated list of all matches. If the full text
    matches several names, ``licence`` is the first in sort order.

    Within a longer text, a licence matches a single paragraph or line, or a contiguous, ordered
    run of all its paragraphs, appearing either as paragraphs or as lines of one paragraph.

    The result has one row per distinct id and text. Null, blank and unknown texts have no licence.
    Catalogue texts with no name or no alphanumeric characters are ignored.
    """
    matches = _hash_passages(docs).join(
        broadcast_if_small(_hash_known_parts(catalogue)), "digest", "left"
    )
    matches = matches.filter("place = 0 OR licence IS NOT NULL")
    # All parts of the same occurrence share a start offset.
    occurrences = matches.groupBy(
        "key", "licence", "wording", expr("place - part AS start")
    ).agg(
        *exprs(
            "size(collect_set(part)) = max(parts) AS whole",
            "max(digest) FILTER (WHERE place = 0) AS digest",
        )
    )
    agg_exprs = exprs(
        "max(digest) AS canonical_sha256",
        "min(licence) FILTER (WHERE whole AND start = 0) AS licence",
        "array_join(sort_array(collect_set(licence) FILTER (WHERE whole)), ',') AS licences",
    )
    per_document = occurrences.groupBy("key").agg(*agg_exprs)
    return per_document.select("key.doc_id", "canonical_sha256", "licence", "licences")


def _hash_passages(docs: DataFrame) -> DataFrame:
    """Compute a ``digest`` for the full text (at ``place`` 0), each paragraph and each line.

    Positions are consecutive only among the paragraphs of a text, and the lines of a paragraph.
    """

    def explode_with_parts(text_col: str, parts: Column) -> Column:
        extra_parts = when(size(parts) > 1, parts).otherwise(array())
        return posexplode(concat(array(text_col), extra_parts))

    # Strip copyright notices first, so a trailing "All rights reserved" isn't split off as a line.
    stripped_docs = texts(docs).select(
        document_key(), _strip_copyright_notices("text").alias("text")
    )
    split_docs = stripped_docs.withColumn("paragraphs", split("text", _PARAGRAPH_BREAK))
    split_docs = split_docs.withColumn("undivided", size("paragraphs") == 1)
    paragraph_cols = explode_with_parts("text", col("paragraphs")).alias(
        "number", "paragraph"
    )
    paragraphs = split_docs.select("key", "undivided", paragraph_cols)
    lines = when(expr("number > 0 OR undivided"), split("paragraph", "\n"))
    passages = paragraphs.select(
        "*", explode_with_parts("paragraph", lines).alias("line", "passage")
    )
    position_sql = "if(line = 0, number + int(number > 0), shiftleft(number + 1L, 32) + line) AS place"
    return passages.select(
        "key",
        expr(position_sql),
        sha2(_normalize_spelling("passage"), 256).alias("digest"),
    )


def _hash_known_parts(catalogue: DataFrame) -> DataFrame:
    """Hash each ``part`` of each ``wording``: a catalogue text, whole or split into paragraphs."""

    def hash_parts(passages: Column) -> Column:
        normalized = array_remove(transform(passages, _normalize_spelling), "")
        return transform(normalized, lambda passage: sha2(passage, 256))

    segmentations = array_distinct(
        array(array("text"), split("text", _PARAGRAPH_BREAK))
    )
    licence_texts = catalogue.select(
        "licence", _strip_copyright_notices("text").alias("text")
    ).dropna()
    variants = licence_texts.select(
        "licence", explode(transform(segmentations, hash_parts)).alias("digests")
    )
    if "digest" in catalogue.columns:
        precomputed_digests = catalogue.select("licence", "digest").dropna()
        variants = variants.union(
            precomputed_digests.select("licence", array("digest"))
        )
    return variants.distinct().selectExpr(
        "licence",
        "xxhash64(digests) AS wording",
        "size(digests) AS parts",
        "posexplode(digests) AS (part, digest)",
    )
