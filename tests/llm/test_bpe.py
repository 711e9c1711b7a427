"""Tests that BPE encoding and decoding match the tokenizers library."""

import os
import random
from pathlib import Path

import pytest
from tokenizers import Tokenizer

from keelwatch.llm import bpe
from keelwatch.llm.vocabulary import DEFAULT_FILE, load_vocabulary, split_words
from tests.helpers import row_multiset, make_df, plan_of
from tests.llm.corpora import EDGE_CASE_ROWS, documents, with_clashing_columns

# Synthetic pre-tokenization edge cases, including letters and digits from recent Unicode versions.
FRAGMENTS = [
    *"aZé世1٣½'!<|>_ \n\t\r\x0b\x1c\x85\xa0 　​﻿\0́😀",
    *("\U00031350", "\U00011f50", "\U000105c0", "\U0010ffff"),
    *("'s", "'ll", "'S", "  ", "\n\n", " the", "<|endoftext|>", "<|endoftext"),
]


@pytest.fixture(scope="module")
def vocabulary():
    return load_vocabulary()


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(str(Path(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)))


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(0)
    random_texts = [
        "".join(rng.choices(FRAGMENTS, k=rng.randrange(30))) for _ in range(600)
    ]
    long_runs = [character * 60_000 + "x" for character in "a !1"]
    return [*EDGE_CASE_ROWS, *enumerate(random_texts + long_runs, start=10)]


@pytest.mark.parametrize("head_words", [0, 100, bpe.MAX_HEAD_WORDS, None])
def test_token_ids_match_reference_tokenizer(
    spark, vocabulary, library, rows, head_words
):
    docs = documents(spark, rows)
    if head_words is None:
        encoded_df = bpe.encode_per_batch(docs, vocabulary)
    else:
        encoded_df = bpe.encode(docs, vocabulary, head_words)
    expected = (
        (i, *library.encode(text or "", add_special_tokens=False).ids)
        for i, text in rows
    )
    assert row_multiset(
        (doc_id, *ids) for doc_id, ids in encoded_df.collect()
    ) == row_multiset(expected)


def test_split_words_matches_reference_pre_tokenizer_across_unicode(
    spark, vocabulary, library
):
    code_points = [*range(0xD800), *range(0xE000, 0x33000)]
    corpus = [
        "".join(f"a{chr(c)}1{chr(c)}!" for c in code_points[offset::16])
        for offset in range(16)
    ]
    words_df = documents(spark, enumerate(corpus)).select(
        "text", split_words("text", vocabulary)
    )
    for text, words in zip(*words_df.toArrow().to_pydict().values()):
        expected = library.pre_tokenizer.pre_tokenize_str(text)
        assert words == [text[start:end] for _, (start, end) in expected]


def test_each_vocabulary_entry_encodes_to_single_token(library):
    """This invariant makes merging by token rank equivalent to applying the listed merge pairs."""
    tokens = library.get_vocab().keys() - {"<|endoftext|>"}
    assert all(len(library.model.tokenize(token)) == 1 for token in tokens)


def test_word_table_has_one_row_per_distinct_word(spark, vocabulary):
    words_df = bpe.build_word_table(
        documents(spark, [(1, "to be or to be"), (2, "to be")]), vocabulary
    )
    assert row_multiset(words_df, "word", "count") == row_multiset(
        [("to", 2), (" be", 3), (" or", 1), (" to", 1)]
    )


def test_encode_reuses_exchange_for_rare_words_and_documents(spark, vocabulary):
    encoded_df = bpe.encode(documents(spark, [(1, "to be or to be")]), vocabulary)
    assert len(encoded_df.collect()[0].ids) == 5
    assert "ReusedExchange" in plan_of(encoded_df)


def test_decode_round_trips_text_without_shuffle(spark, vocabulary, rows):
    decoded_df = bpe.decode(
        bpe.encode_per_batch(documents(spark, rows), vocabulary), vocabulary
    )
    assert row_multiset(decoded_df) == row_multiset(
        (doc_id, text or "") for doc_id, text in rows
    )
    assert "Exchange" not in plan_of(decoded_df)


def test_decode_matches_reference_tokenizer_for_arbitrary_ids(
    spark, vocabulary, library
):
    rng = random.Random(1)
    id_sequences = [
        rng.choices([*range(300), 50256, 99999], k=n % 9) for n in range(300)
    ]
    expected = [library.decode(ids, skip_special_tokens=False) for ids in id_sequences]
    rows = [*zip(id_sequences, expected), (None, ""), ([None, 64], "a")]
    encoded_df = with_clashing_columns(
        make_df(spark, "ids array<int>, expected string, text int", rows)
    )
    decoded_df = bpe.decode(encoded_df, vocabulary)
    assert decoded_df.columns == encoded_df.columns[1:]
    assert row_multiset(decoded_df, "expected", "text") == row_multiset(
        (text, text) for _, text in rows
    )


def test_handles_empty_input(spark, vocabulary):
    assert bpe.decode(bpe.encode(documents(spark), vocabulary), vocabulary).isEmpty()


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        load_vocabulary(Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
