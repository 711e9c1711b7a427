"""Audit how term distributions differ between the sources of a corpus, per language.

For each source, every term in the language's vocabulary gets a share: its smoothed relative
frequency in parts per billion, computed with integer arithmetic. Sources are compared by the L1
distance between their shares, and a source's distinctive terms are those whose share most exceeds
the language-wide share.

A share depends only on the source and the count, so distances are computed from joint count tables
(:mod:`keelwatch.llm.level_products`) without materializing a row per term and source pair. Each
task multiplies one tile: a block of terms across two blocks of sources, all of bounded size.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from keelwatch.functions.sql import exprs
from keelwatch.llm.arrays import (
    RaggedArray,
    slice_batches,
    split_words,
    count_values_per_list,
)
from keelwatch.llm.corpus import sanitize_text
from keelwatch.llm.level_products import compute_l1_distances
from keelwatch.operators.dedup import top_n_per_key
from keelwatch.operators.joins import broadcast_if_within_bytes, join_on
from keelwatch.sources.scratch import Keep, materialize, workspace

SCALE = 1_000_000_000
TILE_TERMS = 2048
TILE_SOURCES = 32

_COUNT_SLICE_BYTES = 16 << 20
_GROUP_KEYS = ("lang", "source")
_TILE_KEYS = ("lang", "term_block", "low", "high")


@dataclass(frozen=True)
class AuditConfig:
    """Settings for the source divergence audit.

    A language's vocabulary is the terms that occur in at least ``min_documents`` of its documents.
    ``smoothing`` is added to every count, and up to ``top_terms`` terms are reported per source.
    """

    min_documents: int = 30
    smoothing: int = 5
    top_terms: int = 50

    def __post_init__(self):
        if self.smoothing < 1:
            raise ValueError("smoothing must be at least 1")

    def share(self, count: str, total: str) -> str:
        """Return SQL for a count's share of a total, smoothed over ``vocabulary`` terms. Never 0."""
        scaled = f"CAST({count} + {self.smoothing:d} AS decimal(20, 0)) * {SCALE}"
        return (
            f"(1 + {scaled} DIV greatest({total} + {self.smoothing:d} * vocabulary, 1))"
        )


def audit_sources(docs: DataFrame, config: AuditConfig = AuditConfig()) -> DataFrame:
    """Return ``lang, source, part, item, value, rank`` rows, ranked by descending value, then item.

    In ``pair`` rows, the item is another source in the language and the value is their distance.
    In ``term`` rows, the item is a term the source uses and the value is the amount by which its
    share exceeds the language-wide share.

    Terms are runs of ASCII letters and non-ASCII characters, with A-Z lowercased. A null text,
    language or source is treated as empty, and rows are not deduplicated. A source without terms
    still has distances; they are all 0 if the language's vocabulary is empty.
    """
    clean_docs = docs.select(
        *(sanitize_text(name).alias(name) for name in (*_GROUP_KEYS, "text"))
    )
    with workspace(docs.sparkSession, "divergence") as keep:
        counts = keep(count_frequent_terms(clean_docs, config.min_documents))
        group_stats = _compute_group_stats(clean_docs, counts, keep)
        stats_lookup = broadcast_if_within_bytes(
            group_stats, "96 + octet_length(lang) + octet_length(source)"
        )
        share_expr = f"{config.share('count', 'total')} AS share"
        cells = join_on(counts, stats_lookup, _GROUP_KEYS).selectExpr("*", share_expr)
        pairs = _compute_pairwise_distances(cells, group_stats, config, keep)
        terms = _rank_distinctive_terms(cells, config)
        result = pairs.unionByName(terms).withColumn("rank", col("rank").cast("int"))
        return materialize(
            result.select(*_GROUP_KEYS, "part", "item", "value", "rank"), "divergence"
        )


def count_frequent_terms(docs: DataFrame, min_documents: int) -> DataFrame:
    """Count each vocabulary ``term`` per source (``count``) and per language (``lang_count``).

    ``is_first`` flags one row per term, so distinct terms can be counted without another shuffle.
    """
    uses_type = "array<struct<source: string, count: long, documents: long>>"
    partial_counts = docs.mapInArrow(
        _count_terms, f"lang string, term string, uses {uses_type}"
    )
    by_source = partial_counts.repartition("lang", "term").selectExpr(
        "lang", "term", "inline(uses)"
    )
    counts = by_source.groupBy("lang", "term", "source").agg(
        *exprs("sum(count) AS count", "sum(documents) AS documents")
    )
    term_window = "OVER (PARTITION BY term, lang)"
    with_totals = counts.selectExpr(
        "*",
        f"sum(documents) {term_window} >= {min_documents:d} AS is_kept",
        f"sum(count) {term_window} AS lang_count",
        f"source = min(source) {term_window} AS is_first",
    )
    return with_totals.filter("is_kept").drop("is_kept", "documents")


def _is_separator(characters: np.ndarray) -> np.ndarray:
    return (characters < ord("a")) | (characters > ord("z")) & (characters < 0x80)


def _count_terms(batches) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, "text", _COUNT_SLICE_BYTES):
        for lang in batch["lang"].unique():
            lang_batch = batch.filter(pc.equal(batch["lang"], lang))
            terms, source_counts = _count_terms_by_source(
                lang_batch["text"], lang_batch["source"].dictionary_encode()
            )
            langs = pa.repeat(lang, len(terms))
            yield pa.record_batch({"lang": langs, "term": terms, "uses": source_counts})


def _count_terms_by_source(
    texts: pa.Array, sources: pa.DictionaryArray
) -> tuple[pa.Array, pa.ListArray]:
    """Return the distinct terms in ``texts`` and their occurrence and document counts per source."""
    words = split_words(texts, lower=True, is_gap=_is_separator)
    terms = words.strings().dictionary_encode()
    offsets = words.offsets
    del words
    doc_terms, term_counts = count_values_per_list(
        RaggedArray(np.array(terms.indices), offsets)
    )
    packed_keys = doc_terms.values.astype(np.int64) << 32 | np.repeat(
        sources.indices, doc_terms.sizes()
    )
    order = np.argsort(packed_keys)
    group_starts = np.flatnonzero(np.diff(packed_keys[order], prepend=-1))
    packed_keys = packed_keys[order[group_starts]]
    source_counts = pa.record_batch(
        {
            "source": sources.dictionary.take(packed_keys & 0xFFFFFFFF),
            "count": np.add.reduceat(term_counts[order], group_starts),
            "documents": np.diff(group_starts, append=len(order)),
        }
    )
    term_offsets = np.searchsorted(
        packed_keys >> 32, np.arange(len(terms.dictionary) + 1)
    )
    counts_by_term = pa.ListArray.from_arrays(
        term_offsets, source_counts.to_struct_array()
    )
    return terms.dictionary.cast(pa.string()), counts_by_term


def _compute_group_stats(docs: DataFrame, counts: DataFrame, keep: Keep) -> DataFrame:
    """Return one row per language and source, with totals for both and the tiling block counts."""
    zero_counts = docs.selectExpr(*_GROUP_KEYS, "0L AS count", "false AS is_first")
    grouped = zero_counts.unionByName(counts.select(*zero_counts.columns)).groupBy(
        *_GROUP_KEYS
    )
    source_stats = keep(
        grouped.agg(*exprs("sum(count) AS total", "count_if(is_first) AS terms"))
    )
    lang_stats = source_stats.groupBy("lang").agg(
        *exprs(
            "sum(total) AS lang_total",
            "sum(terms) AS vocabulary",
            f"sum(terms) DIV {TILE_TERMS} + 1 AS term_blocks",
            f"(count(*) - 1) DIV {TILE_SOURCES} + 1 AS source_blocks",
        )
    )
    return keep(join_on(source_stats.drop("terms"), lang_stats, ["lang"]))


def _compute_pairwise_distances(
    cells: DataFrame, group_stats: DataFrame, config: AuditConfig, keep: Keep
) -> DataFrame:
    cells = cells.selectExpr("*", "pmod(xxhash64(term), term_blocks) AS term_block")
    block_sizes = (
        cells.filter("is_first")
        .groupBy("lang", "term_block")
        .agg(expr("count(*) AS terms"))
    )
    members = group_stats.join(keep(block_sizes), "lang", "left").fillna(
        0, ["term_block", "terms"]
    )

    def group_by_tile(df: DataFrame, *columns: str):
        replicated = df.selectExpr(
            "*",
            "pmod(xxhash64(source), source_blocks) AS own",
            "explode(sequence(0, source_blocks - 1)) AS partner",
        ).selectExpr(
            "*", "least(own, partner) AS low", "greatest(own, partner) AS high"
        )
        return replicated.selectExpr(
            *(f"{name} AS {name}" for name in _TILE_KEYS), *columns
        ).groupBy(*_TILE_KEYS)

    unused_share_expr = f"{config.share('0', 'total')} AS unused_share"
    tiles = group_by_tile(members, "source", "own", "terms", unused_share_expr).cogroup(
        group_by_tile(cells, "source", "term", "count", "share")
    )
    partial_distances = tiles.applyInArrow(
        _compute_tile_distances, "lang string, source string, item string, value long"
    )
    distances = partial_distances.groupBy(*_GROUP_KEYS, "item").agg(
        expr("sum(value) AS value")
    )
    rank_expr = "row_number() OVER (PARTITION BY lang, source ORDER BY value DESC, item) AS rank"
    return distances.selectExpr("*", "'pair' AS part", rank_expr)


def _compute_tile_distances(members: pa.Table, cells: pa.Table) -> pa.Table:
    """Return the partial distances between a tile's two source blocks, in both directions."""
    tile = members.slice(0, 1).to_pylist()[0]
    sources = members["source"].combine_chunks()
    counts = np.zeros((tile["terms"], len(sources)), np.int64)
    shares = counts + members["unused_share"].to_numpy()
    term_indices = cells["term"].combine_chunks().dictionary_encode().indices.to_numpy()
    cell_indices = term_indices, pc.index_in(cells["source"], sources).to_numpy()
    counts[cell_indices], shares[cell_indices] = (
        cells["count"].to_numpy(),
        cells["share"].to_numpy(),
    )

    block_ids = members["own"].to_numpy()
    left = np.flatnonzero(block_ids == tile["low"])
    right = np.flatnonzero(block_ids == tile["high"])
    distances = compute_l1_distances(counts, shares, left, right)
    left_grid, right_grid = np.meshgrid(left, right, indexing="ij")
    is_unique_pair = (left_grid < right_grid) | (tile["low"] != tile["high"])
    pairs = np.stack([left_grid[is_unique_pair], right_grid[is_unique_pair]])
    return pa.table(
        {
            "lang": pa.repeat(tile["lang"], pairs.size),
            "source": sources.take(pairs.ravel()),
            "item": sources.take(pairs[::-1].ravel()),
            "value": np.tile(distances[is_unique_pair], 2),
        }
    )


def _rank_distinctive_terms(cells: DataFrame, config: AuditConfig) -> DataFrame:
    excess_share_expr = f"share - {config.share('lang_count', 'lang_total')} AS value"
    overrepresented = cells.selectExpr(
        *_GROUP_KEYS, "'term' AS part", "term AS item", excess_share_expr
    ).filter("value > 0")
    return top_n_per_key(
        overrepresented,
        _GROUP_KEYS,
        "value DESC, item",
        config.top_terms,
        rank_as="rank",
    )
