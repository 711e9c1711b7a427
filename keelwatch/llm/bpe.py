"""Byte-level BPE encoding via a lookup table of distinct words, and decoding via a join.

Words are split and counted in Spark, and each distinct word is encoded once. A shuffle join on
every occurrence would move many times the corpus size and skew on hot keys such as "the", so the
table is split by frequency. The head, a bounded set of the most frequent words, is broadcast. Only
the remaining words go through a shuffle join, and are merged back into their documents by position.
"""

import zlib
from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    collect_set,
    count,
    explode,
    expr,
    struct,
    xxhash64,
)

from keelwatch.llm.arrays import RaggedArray, sizes_to_offsets, released, slice_batches
from keelwatch.llm.corpus import texts
from keelwatch.llm.vocabulary import Vocabulary, split_words
from keelwatch.sources.scratch import materialize, workspace

MAX_HEAD_WORDS = 1 << 20
MAX_HEAD_WORD_BYTES = 32

_KEY_SCHEMA = "key struct<doc_id: long, text_hash: long>"
_RANKED_SCHEMA = f"{_KEY_SCHEMA}, ranks binary, rare array<string>"


def build_word_table(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return each distinct ``word`` in the corpus with its ``count`` and token ``ids``."""

    def add_ids(batches) -> Iterator[pa.RecordBatch]:
        encode_words = vocabulary.word_encoder()
        return (
            batch.append_column("ids", encode_words(batch["word"])) for batch in batches
        )

    words = texts(docs).select(explode(split_words("text", vocabulary)).alias("word"))
    word_counts = words.groupBy("word").count()
    return word_counts.mapInArrow(add_ids, "word string, count long, ids array<int>")


def encode(
    docs: DataFrame, vocabulary: Vocabulary, head_words: int = MAX_HEAD_WORDS
) -> DataFrame:
    """Return ``doc_id`` and token ``ids`` for each row, matching the tokenizers library.

    No special tokens are added, but those that appear in the text are encoded. Null text produces
    no tokens. Null and duplicate document ids are preserved. At most ``head_words`` words are
    broadcast; this affects performance only, never the result.
    """
    if head_words > MAX_HEAD_WORDS:
        raise ValueError(f"head_words must not exceed {MAX_HEAD_WORDS}")
    with workspace(docs.sparkSession, "bpe"):
        word_table = materialize(build_word_table(docs, vocabulary), "words")
    in_head = _head_condition(word_table, head_words)
    head = _broadcast_by_frequency(word_table.filter(in_head))

    key = struct("doc_id", xxhash64("text").alias("text_hash")).alias("key")
    doc_words = texts(docs).select(key, split_words("text", vocabulary).alias("words"))
    # Both consumers read every column, so Spark reuses this shuffle and splits each text only once.
    ranked = doc_words.mapInArrow(
        partial(_rank_words, head), _RANKED_SCHEMA
    ).repartition("key")
    rare = ranked.mapInArrow(
        _list_rare_words, f"{_KEY_SCHEMA}, position long, word string"
    )
    rare = rare.join(word_table.filter(f"NOT ({in_head})"), "word")
    rare = rare.groupBy("key").agg(
        collect_set(struct("position", "ids")).alias("encoded")
    )
    joined = ranked.join(rare, "key", "left")
    return joined.mapInArrow(partial(_gather_ids, head), "doc_id long, ids array<int>")


def _head_condition(word_table: DataFrame, head_words: int) -> str:
    """Build a SQL predicate selecting at most ``head_words`` of the most frequent short words."""
    is_short = f"octet_length(word) <= {MAX_HEAD_WORD_BYTES}"
    bin_expr = "floor(4 * log2(count))"
    histogram = (
        word_table.filter(is_short).groupBy(expr(bin_expr)).agg(count("*")).collect()
    )
    cutoff = 0
    for frequency_bin, num_words in sorted(histogram, reverse=True):
        if (head_words := head_words - num_words) < 0:
            cutoff = frequency_bin
            break
    return f"{is_short} AND {bin_expr} > {cutoff}"


def _broadcast_by_frequency(words: DataFrame) -> Broadcast:
    """Broadcast words by descending count, as Parquet since every executor keeps a copy on disk."""
    ordered = words.toArrow().sort_by([("count", "descending")])
    sink = pa.BufferOutputStream()
    pq.write_table(ordered.select(["word", "ids"]), sink, compression="zstd")
    return words.sparkSession.sparkContext.broadcast(sink.getvalue().to_pybytes())


def _read_head_column(head: Broadcast, name: str) -> pa.Array:
    file = pq.ParquetFile(pa.BufferReader(head.value))
    return file.read([name], use_threads=False)[name].combine_chunks()


def _rank_words(head: Broadcast, batches) -> Iterator[pa.RecordBatch]:
    """Replace each word with its 1-based head rank. Rare words get 0 and are listed in ``rare``."""
    frequent = _read_head_column(head, "word")

    def rank_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        words = batch["words"].flatten()
        offsets = sizes_to_offsets(batch["words"].value_lengths())
        ranks = RaggedArray(
            pc.index_in(words, frequent).fill_null(-1).to_numpy() + 1, offsets
        )
        missing = np.flatnonzero(ranks.values == 0)
        rare = pa.ListArray.from_arrays(
            np.searchsorted(missing, offsets), words.take(missing)
        )
        return pa.record_batch(
            {"key": batch["key"], "ranks": _pack_ranks(ranks), "rare": rare}
        )

    return map(rank_batch, released(batches))


def _pack_ranks(ranks: RaggedArray) -> pa.Array:
    """Compress ranks, using UTF-8 as a variable-length encoding so frequent words take one byte."""
    rows = (
        ranks.values[start:end].astype("<i4") for start, end in pairwise(ranks.offsets)
    )
    strings = (str(values, "utf-32-le", "surrogatepass") for values in rows)
    packed = [
        zlib.compress(text.encode("utf-8", "surrogatepass"), level=1)
        for text in strings
    ]
    return pa.array(packed, pa.binary())


def _unpack_ranks(packed: pa.Array) -> RaggedArray:
    strings = [
        str(zlib.decompress(row), "utf-8", "surrogatepass")
        for row in packed.to_pylist()
    ]
    ranks = np.frombuffer("".join(strings).encode("utf-32-le", "surrogatepass"), "<i4")
    return RaggedArray(ranks, sizes_to_offsets([len(text) for text in strings]))


def _list_rare_words(batches) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, "ranks"):
        ranks = _unpack_ranks(batch["ranks"])
        missing = np.flatnonzero(ranks.values == 0)
        row_indices = np.repeat(
            np.arange(batch.num_rows), batch["rare"].value_lengths()
        )
        keys = batch["key"].take(row_indices)
        positions = missing - ranks.offsets[row_indices]
        yield pa.record_batch(
            {"key": keys, "position": positions, "word": batch["rare"].flatten()}
        )


def _gather_ids(head: Broadcast, batches) -> Iterator[pa.RecordBatch]:
    frequent_ids = _read_head_column(head, "ids")
    for batch in slice_batches(batches, "ranks"):
        ranks, (positions, rare_ids) = (
            _unpack_ranks(batch["ranks"]),
            batch["encoded"].flatten().flatten(),
        )
        starts = np.repeat(
            ranks.offsets[:-1], batch["encoded"].value_lengths().fill_null(0)
        )
        indices = ranks.values - 1
        indices[starts + positions.to_numpy()] = len(frequent_ids) + np.arange(
            len(rare_ids)
        )
        word_ids = pa.concat_arrays([frequent_ids, rare_ids]).take(indices)
        doc_ids, _ = batch["key"].flatten()
        yield pa.record_batch(
            {"doc_id": doc_ids, "ids": _group_ids_by_document(word_ids, ranks.offsets)}
        )


def _group_ids_by_document(
    word_ids: pa.ListArray, word_offsets: np.ndarray
) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        word_ids.offsets.take(word_offsets), word_ids.values
    )


def encode_per_batch(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return the same result as :func:`encode`, using a separate word table for each batch.

    Words are re-encoded in every batch that contains them, but this takes one pass and no shuffle.
    """

    def encode_batches(batches) -> Iterator[pa.RecordBatch]:
        encode_words = vocabulary.word_encoder()
        for batch in batches:
            words = batch["words"].flatten().dictionary_encode()
            word_ids = encode_words(words.dictionary)
            sizes = batch["words"].value_lengths()
            rows = pa.ListArray.from_arrays(sizes_to_offsets(sizes), words.indices)
            for chunk in slice_batches(
                [batch.select(["doc_id"]).append_column("rows", rows)], "rows"
            ):
                offsets = sizes_to_offsets(chunk["rows"].value_lengths())
                ids = _group_ids_by_document(
                    word_ids.take(chunk["rows"].flatten()), offsets
                )
                yield pa.record_batch({"doc_id": chunk["doc_id"], "ids": ids})

    doc_words = texts(docs).select(
        "doc_id", split_words("text", vocabulary).alias("words")
    )
    return doc_words.mapInArrow(encode_batches, "doc_id long, ids array<int>")


def decode(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Replace ``ids`` with the decoded ``text``, including special tokens.

    An existing ``text`` column is overwritten; other columns are preserved. Null and unknown ids
    are skipped, a null list is treated as empty, and invalid UTF-8 bytes become U+FFFD.

    Ids are hash-joined to the broadcast token table in Arrow without exploding the lists.
    Exploding them would double the cost of a round trip and require regrouping.
    """
    pieces = {
        **vocabulary.pieces,
        **{s.encode(): i for s, i in vocabulary.specials.items()},
    }
    table = pa.record_batch(
        {"id": pa.array(pieces.values(), pa.int32()), "piece": list(pieces)}
    )
    broadcast = encoded.sparkSession.sparkContext.broadcast(table)

    @arrow_udf("string")
    def decode_ids(id_lists: pa.Array) -> pa.Array:
        chunks = slice_batches([pa.record_batch({"ids": id_lists})], "ids")
        return pa.concat_arrays(
            [_decode_tokens(chunk["ids"], broadcast.value) for chunk in chunks]
        )

    return encoded.withColumn("text", decode_ids("ids")).drop("ids")


def _decode_tokens(id_lists: pa.ListArray, table: pa.RecordBatch) -> pa.Array:
    pieces = (
        table["piece"].take(pc.index_in(id_lists.flatten(), table["id"])).fill_null(b"")
    )
    doc_pieces = pa.ListArray.from_arrays(
        sizes_to_offsets(id_lists.value_lengths().fill_null(0)), pieces
    )
    doc_bytes = pc.binary_join(doc_pieces, b"").to_pylist()
    return pa.array([text.decode(errors="replace") for text in doc_bytes], pa.string())
