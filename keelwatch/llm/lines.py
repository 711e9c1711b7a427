"""Remove exact and near-duplicate lines across a corpus, keeping the first occurrence."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    btrim,
    coalesce,
    col,
    collect_set,
    expr,
    length,
    lit,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    sort_array,
    split,
    when,
)

from keelwatch.llm.classes import with_component_min
from keelwatch.llm.corpus import digest, document_key, unnest_document, nest_document
from keelwatch.llm.edit_join import EditTolerance, cluster_by_edit_distance
from keelwatch.operators.joins import broadcast_if_within_bytes
from keelwatch.sources.scratch import materialize, workspace

_WHITESPACE_CHARS = " \t\n\x0b\x0c\r"


def dedup_lines(
    docs: DataFrame, tolerance: EditTolerance = EditTolerance()
) -> DataFrame:
    """Return ``doc_id``, the deduplicated ``text``, ``n_lines`` and ``removed_lines`` for each row.

    Lines are split on line feeds, numbered from 0, and compared after trimming ASCII whitespace.
    Lines within the edit tolerance are linked, and each connected component keeps only its first
    occurrence, ordered by ``doc_id`` (nulls last) and then by line number. Duplicates within a
    document are removed too. Blank lines are always kept.

    A null text counts as one blank line. Duplicate rows are treated as one document and get the
    same result; different texts with the same id are ordered by their digest.
    """
    return _with_remaining_text(docs, tolerance).selectExpr(
        "CAST(doc.doc_id AS long) AS doc_id",
        "coalesce(remaining, '') AS text",
        "CAST(size(lines) AS long) AS n_lines",
        "coalesce(removed, array()) AS removed_lines",
    )


def drop_duplicate_lines(
    docs: DataFrame, tolerance: EditTolerance = EditTolerance()
) -> DataFrame:
    """Remove the same lines as :func:`dedup_lines`, preserving all input columns.

    Documents left blank by the removal are dropped. Those that lose no lines are returned unchanged.
    """
    deduped_docs = _with_remaining_text(docs, tolerance)
    # Reference the remaining text only once, because a filter recomputes it for each reference.
    has_content = col("remaining").rlike(f"[^{_WHITESPACE_CHARS}]")
    return unnest_document(
        deduped_docs.filter(col("removed").isNull() | has_content), col("remaining")
    )


def _trim_whitespace(col_name: str) -> Column:
    # btrim scans the whole string, so apply it only to the few values that need trimming.
    text = col(col_name)
    is_padded = reduce(
        or_, (text.startswith(char) | text.endswith(char) for char in _WHITESPACE_CHARS)
    )
    return when(is_padded, btrim(text, lit(_WHITESPACE_CHARS))).otherwise(text)


def _with_remaining_text(docs: DataFrame, tolerance: EditTolerance) -> DataFrame:
    removals = broadcast_if_within_bytes(
        _find_lines_to_remove(docs, tolerance), "96 + 4 * size(removed)"
    )
    joined = nest_document(docs, document_key()).join(removals, "key", "left")
    split_docs = joined.withColumn("lines", split(coalesce("doc.text", lit("")), "\n"))
    remaining_lines_sql = "transform(array_except(sequence(0, size(lines) - 1), removed), at -> lines[at])"
    deduped_text = when(
        col("removed").isNotNull(), array_join(expr(remaining_lines_sql), "\n")
    )
    return split_docs.withColumn("remaining", coalesce(deduped_text, "doc.text"))


def _find_lines_to_remove(docs: DataFrame, tolerance: EditTolerance) -> DataFrame:
    """Return the ``key`` and ``removed`` line numbers of each document with lines to remove."""
    numbered_lines = docs.select(document_key(), "text").select(
        "key", posexplode(split("text", "\n")).alias("number", "line")
    )
    occurrences = numbered_lines.withColumn("line", _trim_whitespace("line")).filter(
        "line != ''"
    )

    with workspace(docs.sparkSession, "lines") as checkpoint:
        line_counts = occurrences.groupBy("line").count()
        id_cols = {"node": monotonically_increasing_id(), "digest": digest("line")}
        size_cols = {"chars": length("line"), "bytes": octet_length("line")}
        distinct_lines = checkpoint(line_counts.withColumns(id_cols | size_cols))
        payloads = distinct_lines.selectExpr("node", "line AS payload", *size_cols)
        clusters = cluster_by_edit_distance(payloads, tolerance, checkpoint)

        clustered_lines = distinct_lines.drop("line").join(
            broadcast_if_within_bytes(clusters, 32), "node", "left"
        )
        duplicate_lines = clustered_lines.filter("count > 1 OR label IS NOT NULL")
        duplicate_lines = checkpoint(
            duplicate_lines.selectExpr("digest", "coalesce(label, node) AS label")
        )
        sort_key = expr("struct(key.doc_id IS NULL AS unnamed, key, number) AS place")
        hashed_occurrences = occurrences.select(
            sort_key, digest("line").alias("digest")
        )
        duplicate_occurrences = checkpoint(
            hashed_occurrences.join(
                broadcast_if_within_bytes(duplicate_lines, 48), "digest"
            ).drop("digest")
        )

        lines_to_remove = (
            with_component_min(duplicate_occurrences, "place")
            .filter("place != first")
            .select("place.*")
        )
        line_numbers = sort_array(collect_set("number")).alias("removed")
        return materialize(lines_to_remove.groupBy("key").agg(line_numbers), "removals")
