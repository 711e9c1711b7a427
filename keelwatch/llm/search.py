"""Exact top-k search by integer inner product, using impact-ordered inverted indexes.

Each dimension's postings are grouped into segments of equal quantised value. A query processes
whole segments in descending order of absolute score contribution (Anh and Moffat, SIGIR 2006).
It terminates early once the upper bound on the remaining segments leaves only a few top-k
candidates, which are then rescored exactly. The rare vectors whose scores could overflow 64 bits
are scored with Python's arbitrary-precision integers instead.
"""

from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.types import IntegralType

from keelwatch.llm.arrays import sizes_to_offsets
from keelwatch.sources.scratch import materialize

_QUANTISATION_LEVELS = 64
# Maximum fraction of a shard, in addition to the top k, left to rescore on early termination.
_RESCORE_FRACTION = 1 / 32
# Maximum score the index can produce, leaving int64 headroom for upper-bound calculations.
_MAX_INDEXED_SCORE = 2**60
_RESULT_SCHEMA = "query_id long, vec_id long, score long, overflow long"


def quantise(embeddings: DataFrame, scale: float) -> DataFrame:
    """Return ``vec_id`` and ``vector``, quantising ``embedding`` values as ``floor(scale * x)``.

    Values are stored as doubles, which represent these integers exactly at any magnitude. Vectors
    that are null or contain a null or non-finite element are dropped.
    """
    is_finite = "forall(embedding, x -> abs(CAST(x AS double)) < double('inf'))"
    scaled_expr = f"transform(embedding, x -> {float(scale)}D * CAST(x AS double))"
    floored_expr = f"transform({scaled_expr}, x -> IF(abs(x) < {2**52}D, double(floor(x)), x)) AS vector"
    return embeddings.filter(is_finite).selectExpr("vec_id", floored_expr)


def top_k(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    shard_rows: int = 16_384,
    block_rows: int = 4096,
) -> DataFrame:
    """Return each query's top ``k`` matches as ``query_id, rank, vec_id, score``.

    Both inputs need ``vec_id`` and an integer-valued ``vector``. Ties go to the smaller id, and
    self-matches are excluded. Shorter vectors are zero-padded. Rows are deduplicated by id, keeping
    the greatest vector, and rows containing nulls are dropped. Vectors of any magnitude are
    supported; an error is raised only if a score in the result overflows a long.

    Each task indexes about ``shard_rows`` vectors and processes about ``block_rows`` queries.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    queries, vectors = (
        materialize(_clean_vectors(df), "vectors") for df in (queries, vectors)
    )
    num_blocks = queries.count() // block_rows + 1
    num_shards = vectors.count() // shard_rows + 1

    def group_by_tile(
        df: DataFrame,
        hash_col: str,
        num_buckets: int,
        replica_col: str,
        num_replicas: int,
    ):
        tile_exprs = (
            f"pmod(hash(vec_id), {num_buckets}) {hash_col}",
            f"explode(sequence(0, {num_replicas - 1})) {replica_col}",
        )
        return df.selectExpr("*", *tile_exprs).groupBy("shard", "block")

    tiles = group_by_tile(queries, "block", num_blocks, "shard", num_shards).cogroup(
        group_by_tile(vectors, "shard", num_shards, "block", num_blocks)
    )

    def search_tile(query_table: pa.Table, vector_table: pa.Table) -> pa.Table:
        return _search_tile(query_table, vector_table, k)

    rank_expr = "row_number() OVER (PARTITION BY query_id ORDER BY overflow DESC, score DESC, vec_id)"
    ranked = tiles.applyInArrow(search_tile, _RESULT_SCHEMA).selectExpr(
        "*", f"{rank_expr} AS rank"
    )
    overflow_error = (
        "raise_error(concat('A score of query ', query_id, ' does not fit a long'))"
    )
    score_expr = f"IF(overflow = 0, score, {overflow_error}) AS score"
    return ranked.filter(f"rank <= {k}").selectExpr(
        "query_id", "rank", "vec_id", score_expr
    )


def _clean_vectors(df: DataFrame) -> DataFrame:
    is_integral = isinstance(df.schema["vector"].dataType.elementType, IntegralType)
    vector = col("vector").cast("array<long>" if is_integral else "array<double>")
    typed = df.select(col("vec_id").cast("long"), vector)
    valid = typed.filter("vec_id IS NOT NULL AND forall(vector, x -> x IS NOT NULL)")
    return valid.groupBy("vec_id").agg(F.max("vector").alias("vector"))


def _search_tile(query_table: pa.Table, vector_table: pa.Table, k: int) -> pa.Table:
    """Return each query's top ``k`` in a tile, with scores as a wrapped long and an overflow sign."""
    results = []
    if query_table.num_rows and vector_table.num_rows:
        vector_table = vector_table.sort_by("vec_id")
        arrays = [
            table["vector"].combine_chunks() for table in (query_table, vector_table)
        ]
        width = max(array.value_lengths().to_numpy().max(initial=1) for array in arrays)
        queries, vectors = (_pad_vectors(array, width) for array in arrays)
        shard = _Shard(vector_table["vec_id"].to_numpy(), vectors)
        for query_id, query in zip(query_table["vec_id"].to_pylist(), queries):
            neighbours = [hit for hit in shard.best(query, k + 1) if hit[1] != query_id]
            for score, vec_id in neighbours[:k]:
                overflow, wrapped = divmod(score + 2**63, 2**64)
                results.append(
                    (query_id, vec_id, wrapped - 2**63, max(-1, min(overflow, 1)))
                )
    columns = np.array(results, np.int64).reshape(-1, 4).T
    return pa.table(list(columns), ["query_id", "vec_id", "score", "overflow"])


def _pad_vectors(vectors: pa.ListArray, width: int) -> np.ndarray:
    values = vectors.flatten().to_numpy()
    matrix = np.zeros((len(vectors), width), values.dtype)
    matrix[np.arange(width) < vectors.value_lengths().to_numpy()[:, None]] = values
    return matrix


def _is_indexable(vectors: np.ndarray) -> np.ndarray:
    limit = isqrt(_MAX_INDEXED_SCORE // vectors.shape[-1])
    return ((-limit <= vectors) & (vectors <= limit)).all(axis=-1)


class _Shard:
    """A shard of vectors sorted by id. All are indexed except those that risk overflow."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self._ids = ids
        self._vectors = vectors
        indexable = _is_indexable(vectors)
        self._indexed = np.flatnonzero(indexable)
        self._others = np.flatnonzero(~indexable)
        self._index = (
            ImpactIndex(vectors[indexable].astype(np.int64))
            if indexable.any()
            else None
        )

    def best(self, query: np.ndarray, k: int) -> list[tuple[int, int]]:
        """Return the top ``k`` matches as ``(score, id)`` pairs."""
        hits, unscored = [], slice(None)
        if self._index and _is_indexable(query):
            rows, scores, _ = self._index.search(query.astype(np.int64), k)
            hits += zip(scores.tolist(), self._ids[self._indexed[rows]].tolist())
            unscored = self._others
        if ids := self._ids[unscored].tolist():
            to_python_int = np.frompyfunc(int, 1, 1)
            hits += zip(
                to_python_int(self._vectors[unscored]) @ to_python_int(query), ids
            )
        return sorted(hits, key=lambda hit: (-hit[0], hit[1]))[:k]


class ImpactIndex:
    """An inverted index over a shard, with postings segmented by dimension and quantised value."""

    def __init__(self, vectors: np.ndarray):
        self._vectors = vectors
        step = np.abs(vectors).max(axis=0) // _QUANTISATION_LEVELS + 1
        levels = (vectors + step // 2) // step
        self._rounding = np.abs(vectors - levels * step).max(axis=0)

        rows, dimensions = np.nonzero(levels)
        segments = (
            dimensions * (2 * _QUANTISATION_LEVELS + 1)
            + levels[rows, dimensions]
            + _QUANTISATION_LEVELS
        )
        self._postings = rows[np.argsort(segments, kind="stable")]
        segments, self._sizes = np.unique(segments, return_counts=True)
        self._offsets = sizes_to_offsets(self._sizes)
        self._dimension, level = np.divmod(segments, 2 * _QUANTISATION_LEVELS + 1)
        self._value = (level - _QUANTISATION_LEVELS) * step[self._dimension]

    def search(self, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, int]:
        """Return the top ``k`` rows (ties in row order), their scores and the count of postings read."""
        impacts = query[self._dimension] * self._value
        # Segments whose impacts have the same bit length are processed as one tier.
        tiers = np.frexp(impacts)[1]
        partial_scores = np.zeros(len(self._vectors), np.int64)
        k, postings_read = min(k, len(partial_scores)), 0
        for tier in range(tiers.max(initial=1), 0, -1):
            postings_read += self._accumulate(partial_scores, tiers == tier, impacts)
            is_candidate = self._possible(
                query, partial_scores, np.where(tiers < tier, impacts, 0), k
            )
            if np.count_nonzero(is_candidate) <= k + _RESCORE_FRACTION * len(
                is_candidate
            ):
                break
        rows = np.flatnonzero(is_candidate)
        scores = self._vectors[rows] @ query
        top_indices = np.argsort(-scores, kind="stable")[:k]
        return rows[top_indices], scores[top_indices], postings_read

    def _accumulate(
        self, scores: np.ndarray, segment_mask: np.ndarray, impacts: np.ndarray
    ) -> int:
        run_bounds = self._offsets[
            np.flatnonzero(np.diff(segment_mask, prepend=False, append=False))
        ]
        postings = [
            self._postings[start:end]
            for start, end in run_bounds.reshape(-1, 2).tolist()
        ]
        contributions = np.repeat(impacts[segment_mask], self._sizes[segment_mask])
        if postings:
            np.add.at(scores, np.concatenate(postings), contributions)
        return len(contributions)

    def _possible(
        self,
        query: np.ndarray,
        partial_scores: np.ndarray,
        remaining_impacts: np.ndarray,
        k: int,
    ) -> np.ndarray:
        """Return a mask of rows that can still reach the top ``k``.

        A row is in at most one segment per dimension, so its score can grow by at most each
        dimension's largest remaining impact plus rounding error. The minimum of any ``k`` exact
        scores is a safe pruning threshold.
        """
        max_impacts = np.zeros(len(query), np.int64)
        np.maximum.at(max_impacts, self._dimension, remaining_impacts)
        max_gain = max_impacts.sum() + np.abs(query) @ self._rounding
        top_rows = np.argpartition(partial_scores, -k)[-k:]
        return partial_scores >= (self._vectors[top_rows] @ query).min() - max_gain
