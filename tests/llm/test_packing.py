"""Test that packing preserves all tokens and respects capacity and harmonic size classes."""

import random
from collections import Counter, defaultdict

import pytest

from keelwatch.llm.packing import assemble_sequences, split_into_chunks, pack_chunks
from tests.helpers import row_multiset, make_df
from tests.llm.corpora import with_clashing_columns

ENCODED_SCHEMA = "doc_id long, ids array<int>"
END, PAD = 0, -1


@pytest.mark.parametrize("capacity", [100, 1024])
def test_documents_round_trip_through_packed_sequences(spark, capacity):
    rng = random.Random(capacity)
    lengths = [
        0,
        capacity - 1,
        capacity,
        300 * capacity,
        *rng.choices(range(capacity), k=400),
    ]
    docs = {
        n: rng.choices(range(1, 50_000), k=length) for n, length in enumerate(lengths)
    }
    chunks_df = split_into_chunks(
        with_clashing_columns(make_df(spark, ENCODED_SCHEMA, docs.items())),
        capacity,
        END,
    )
    packed_df = pack_chunks(with_clashing_columns(chunks_df.repartition(5)), capacity)
    sequences_df = assemble_sequences(packed_df, capacity, PAD)
    sequences = {row.sequence_id: row for row in sequences_df.collect()}

    unpacked = {doc_id: [] for doc_id in docs}
    for chunk in packed_df.drop("ids").orderBy("start").collect():
        assert chunk.start == len(unpacked[chunk.doc_id])
        assert chunk.doc_tokens == lengths[chunk.doc_id] + 1
        unpacked[chunk.doc_id] += sequences[chunk.sequence_id].ids[chunk.offset :][
            : chunk.length
        ]
    assert unpacked == {doc_id: [*ids, END] for doc_id, ids in docs.items()}
    assert sorted(sequences) == list(range(len(sequences)))
    for row in sequences.values():
        assert row.ids[sum(row.lengths) :] == [PAD] * (capacity - sum(row.lengths))
    assert sum(lengths) + len(lengths) > 0.98 * capacity * len(sequences)


def test_class_k_sequence_contains_k_unsplit_documents(spark):
    lengths = [51, 100, 34, 50, 40, 45, 26, 33, 30, *[10] * 20]
    docs = make_df(
        spark, ENCODED_SCHEMA, [(n, [1] * length) for n, length in enumerate(lengths)]
    )
    packed_df = pack_chunks(
        split_into_chunks(docs, 100, max_slack=100).repartition(3), 100
    )
    lengths_per_sequence = [
        row.lengths for row in assemble_sequences(packed_df, 100, PAD).collect()
    ]
    assert all(
        100 // length == len(chunk_lengths)
        for chunk_lengths in lengths_per_sequence
        for length in chunk_lengths
    )
    assert Counter(map(len, lengths_per_sequence)) == {1: 2, 2: 2, 3: 1, 10: 2}


def test_full_sequences_match_sequential_bin_packing(spark):
    lengths = random.Random(1).choices(range(1, 65), k=500)
    open_bins = {}
    closed_bins = set()
    for chunk_id, length in enumerate(lengths):
        current_bin = open_bins.setdefault(64 // length, [])
        current_bin.append(
            (chunk_id, sum(lengths[other_id] for other_id, _ in current_bin))
        )
        if len(current_bin) == 64 // length:
            closed_bins.add(tuple(open_bins.pop(64 // length)))

    actual_bins = defaultdict(list)
    chunks_df = make_df(spark, "number long, length long", enumerate(lengths))
    for chunk in pack_chunks(chunks_df, 64).orderBy("offset").collect():
        actual_bins[chunk.sequence_id].append((chunk.number, chunk.offset))
    assert closed_bins <= set(map(tuple, actual_bins.values()))
    assert len(actual_bins) <= len(closed_bins) + len(open_bins)


def test_assemble_sequences_handles_edge_case_rows(spark):
    rows = [(0, 0, None, 2, [7, 8])] * 2 + [(0, 2, 1, 1, None), (None, 0, 2, 1, [9])]
    schema = "sequence_id long, offset long, doc_id long, length long, ids array<int>"
    packed_df = make_df(spark, schema, rows)
    (sequence,) = assemble_sequences(with_clashing_columns(packed_df), 3, PAD).collect()
    assert tuple(sequence) == (0, [7, 8, PAD], [None], [2])
    assert assemble_sequences(packed_df.limit(0), 3, PAD).isEmpty()


def test_handles_edge_case_rows(spark):
    docs = make_df(
        spark, ENCODED_SCHEMA, [(1, None), (2, []), (3, [7]), (3, [7]), (None, [8, 9])]
    )
    packed_df = pack_chunks(split_into_chunks(docs, 16, END), 16)
    expected = [(1, 1, 0), (2, 1, 0), (3, 2, 0), (3, 2, 0), (None, 3, 0)]
    assert row_multiset(packed_df, "doc_id", "length", "sequence_id") == row_multiset(
        expected
    )
    assert len(row_multiset(packed_df, "offset")) == 5
    assert row_multiset(split_into_chunks(docs, 16), "doc_id") == row_multiset(
        [3, 3, None]
    )


def test_handles_empty_input(spark):
    assert pack_chunks(
        split_into_chunks(make_df(spark, ENCODED_SCHEMA), 16, END), 16
    ).isEmpty()


def test_rejects_chunk_exceeding_capacity(spark):
    with pytest.raises(ValueError, match="length"):
        pack_chunks(make_df(spark, "length long", [(17,)]), 16)
