"""Check every output column, row by row, for queries that have no reference SQL.

The texts, including their credentials and special tokens, are synthetic.
"""

import os
import random
import re
import struct
import zlib
from hashlib import sha256
from itertools import accumulate, groupby
from pathlib import Path

import pytest
from tokenizers import Tokenizer

from keelwatch.llm import queries
from keelwatch.llm.vocabulary import DEFAULT_FILE
from tests.helpers import row_multiset, make_df
from tests.llm.corpora import documents, random_text

FRAGMENTS = [
    "Token",
    "api_key",
    "= ",
    ":'",
    "AKIA",
    "Z9" * 8,
    "0123456789ab",
    "é😀",
    " ",
    "x-y.z",
]
TEXTS = [
    None,
    "",
    "Released under the MIT License.",
    f"{random_text(1, 1500)}\n<|endoftext|>\nReleased under the MIT Licence",
    *(
        "".join(random.Random(n).choices(FRAGMENTS, k=60)) + random_text(n, 40)
        for n in range(2, 40)
    ),
]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    documents(spark, enumerate(TEXTS)).write.parquet(f"{corpus_dir}/documents.parquet")
    make_df(spark, "doc_id long, quality int").write.parquet(
        f"{corpus_dir}/labels.parquet"
    )
    pages = [(1, "//a.example", "<nav>Home</nav><p>é &amp;  😀<p>Two"), (2, None, None)]
    pages = make_df(spark, "page_id long, url string, html string", pages)
    pages.write.parquet(f"{corpus_dir}/pages.parquet")
    return str(corpus_dir)


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(str(Path(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)))


@pytest.fixture(scope="module")
def encoded(tokenizer):
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in TEXTS
    ]


def sha256_hex(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def test_licence_scan(spark, tables):
    actual = {
        row.doc_id: tuple(row)[1:]
        for row in queries.licence_scan(spark, tables).collect()
    }
    assert len(actual) == len(TEXTS) and actual[0] == actual[1] == (
        sha256_hex(""),
        None,
        "",
    )
    assert actual[2] == (sha256_hex("releasedunderthemitlicense"), "MIT", "MIT")
    assert actual[3][1:] == (None, "MIT")


def test_bpe_round_trip(spark, tables, tokenizer, encoded):
    expected = (
        (
            n,
            len(ids),
            sha256_hex(",".join(map(str, ids))),
            sha256_hex(tokenizer.decode(ids, False)),
        )
        for n, ids in enumerate(encoded)
    )
    columns = "doc_id", "n_tokens", "ids_sha256", "decoded_sha256"
    assert row_multiset(
        queries.bpe_round_trip(spark, tables), *columns
    ) == row_multiset(expected)


def test_harmonic_packing(spark, tables, encoded):
    chunks = (
        queries.harmonic_packing(spark, tables)
        .orderBy("sequence_id", "offset")
        .collect()
    )
    for _, sequence in groupby(chunks, lambda chunk: chunk.sequence_id):
        offsets, lengths = zip(*((chunk.offset, chunk.length) for chunk in sequence))
        assert offsets == (0, *accumulate(lengths))[:-1] and sum(lengths) <= 1024
    for chunk in chunks:
        ids = [*encoded[chunk.doc_id], 0]
        id_bytes = struct.pack(f"<{chunk.length}I", *ids[chunk.start :][: chunk.length])
        assert (chunk.ids_crc32, chunk.doc_tokens) == (zlib.crc32(id_bytes), len(ids))
    actual_positions = (
        (c.doc_id, pos) for c in chunks for pos in range(c.start, c.start + c.length)
    )
    expected_positions = (
        (n, pos) for n, ids in enumerate(encoded) for pos in range(len(ids) + 1)
    )
    assert row_multiset(actual_positions) == row_multiset(expected_positions)


def test_secret_scan(spark, tables):
    keyword_pattern = "(?:password|passwd|secret|token|api_?key)"
    rules = {
        "assign": (
            f"""(?ai){keyword_pattern}["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
            6,
        ),
        "access": ("(AKIA[A-Z0-9]+)", 20),
        "hex": ("([0-9a-f]+)", 24),
    }
    actual = queries.secret_scan(spark, tables).orderBy("doc_id").collect()
    for row, text in zip(actual, TEXTS, strict=True):
        matches = [
            (kind, m) for kind in rules for m in re.finditer(rules[kind][0], text or "")
        ]
        spans = [
            (kind, *m.span()) for kind, m in matches if len(m[1]) >= rules[kind][1]
        ]
        expected_spans = [
            ":".join(map(str, span)) for span in sorted(spans, key=lambda span: span[1])
        ]
        counts_by_kind = row_multiset(kind for kind, *_ in spans)
        assert [row[f"n_{kind}"] for kind in rules] == [
            counts_by_kind[kind] for kind in rules
        ]
        assert row.base_sha256 == sha256_hex(",".join(expected_spans))
        assert re.findall(r"(?:assign|access|hex):\d+:\d+", row.spans) == expected_spans
    assert all(any(row[f"n_{kind}"] for row in actual) for kind in rules)


def test_line_dedup(spark, tables):
    expected = [(n, text or "", 1, 0) for n, text in enumerate(TEXTS)]
    expected[3] = (3, TEXTS[3].rpartition("\n")[0], 3, 1)
    columns = "doc_id", "text", "n_lines", "n_removed"
    assert row_multiset(queries.line_dedup(spark, tables), *columns) == row_multiset(
        expected
    )


def test_quality_scores(spark, tables):
    expected = ((n, zlib.crc32(b"%d" % n) % 5 == 0, 0.5, 1) for n in range(len(TEXTS)))
    columns = "doc_id", "held_out", "score", "predicted"
    assert row_multiset(
        queries.quality_scores(spark, tables), *columns
    ) == row_multiset(expected)


def test_main_texts(spark, tables):
    actual = row_multiset(
        queries.main_texts(spark, tables), "page_id", "url", "text", "n_chars"
    )
    assert actual == row_multiset(
        [(1, "//a.example", "é & 😀\nTwo", 9), (2, None, "", 0)]
    )


def test_secret_assignment_span_starts_at_keyword(spark, tmp_path):
    text = f'😀 Token = "{"0123456789ab" * 2}" apikey:AKIA{"Z9" * 8}'
    documents(spark, [(1, text)]).write.parquet(f"{tmp_path}/documents.parquet")
    expected_spans = "assign:2:35,hex:11:35,assign:37:64,access:44:64"
    result_df = queries.secret_scan(spark, str(tmp_path))
    assert row_multiset(result_df, "spans", "base_sha256") == row_multiset(
        [(expected_spans, sha256_hex(expected_spans))]
    )
