"""Tests for secret detection using rules and learned formats. All credentials here are fake."""

import math
import random
import string
from collections import Counter, defaultdict

import pytest

from keelwatch.llm.automata import infer_automaton
from keelwatch.llm.credentials import find_secrets, learn_formats, redact_secrets
from tests.helpers import row_multiset, make_df
from tests.llm.corpora import LONG_TEXT, EDGE_CASE_ROWS, documents, random_text

HEX = "0123456789abcdef"
ALPHANUMERIC = string.ascii_letters + string.digits


def made_up(seed: int, alphabet: str, length: int) -> str:
    return "".join(random.Random(seed).choices(alphabet, k=length))


def find_secrets_by_doc(docs, formats) -> dict[int, list[tuple[str, str]]]:
    texts = dict(docs.select("doc_id", "text").collect())
    return {
        doc_id: [
            (span.format or span.kind, texts[doc_id][span.start : span.end])
            for span in spans
        ]
        for doc_id, spans in find_secrets(docs, formats).collect()
        if spans
    }


def test_state_merging_recovers_prefix_and_loop():
    automaton = infer_automaton(f"key_{made_up(n, HEX, 20)}" for n in range(300))
    assert len(automaton.moves) == 5
    assert all(
        sum(2**log_prob for _, log_prob in s.values()) == pytest.approx(1)
        for s in automaton.moves
    )
    assert automaton.log_likelihood(f"key_{made_up(-1, HEX, 20)}") == pytest.approx(
        -86, abs=2
    )
    for invalid_token in (f"kex_{made_up(1, HEX, 20)}", "key_" + "g" * 20, ""):
        assert automaton.log_likelihood(invalid_token) == -math.inf


def test_states_with_different_suffixes_are_not_merged():
    automaton = infer_automaton(["ab1", "cb2"] * 200)
    assert [automaton.log_likelihood(text) for text in ("ab1", "cb2", "ab2")] == [
        -1,
        -1,
        -math.inf,
    ]


def test_transition_probabilities_match_observed_frequencies():
    alphabets = {"a_": "xyz", "b_": "01"}
    examples = [
        prefix + made_up(n, alphabets[prefix], 1 + n % 7)
        for prefix in alphabets
        for n in range(300)
    ]
    automaton = infer_automaton(examples)
    counts = defaultdict(Counter)
    for example in examples:
        state = 0
        for symbol in (*example, ""):
            counts[state][symbol] += 1
            state, _ = automaton.moves[state][symbol]
    for state, transitions in enumerate(automaton.moves):
        expected = {
            symbol: n / counts[state].total() for symbol, n in counts[state].items()
        }
        assert {
            symbol: 2**log_prob for symbol, (_, log_prob) in transitions.items()
        } == pytest.approx(expected)


def test_rule_based_detection(spark):
    access_key = "AKIA" + "Z9" * 8
    hex_token = made_up(1, HEX, 24)
    cases = {
        '😀 PassWD\' : "abc.d=" token=short': [("assign", "abc.d=")],
        f"apikey={access_key} api_key = {hex_token}": [
            ("assign", access_key),
            ("access", access_key),
            ("assign", hex_token),
            ("hex", hex_token),
        ],
        f"{access_key[:-1]} {hex_token[:-1]} x{hex_token}g": [("hex", hex_token)],
        "token=token: hidden-by-the-failing-match": [],
        "ſecret=abcdefg toKen=abcdefg secret\t=abcdefg": [],
    }
    docs = documents(spark, enumerate(cases))
    empty_examples_df = make_df(spark, "kind string, value string")
    expected = {doc_id: spans for doc_id, spans in enumerate(cases.values()) if spans}
    assert find_secrets_by_doc(docs, learn_formats(docs, empty_examples_df)) == expected


def test_learned_formats_detect_bare_secrets_without_false_positives(spark):
    assignment_texts = [
        f"{random_text(n, 200)} secret=zq_{made_up(n, HEX, 18)}" for n in range(80)
    ]
    bare_secrets = [("assign", f"zq_{made_up(n, HEX, 18)}") for n in range(100, 120)]
    bare_secrets += [
        ("github_token", f"ghp_{made_up(n, ALPHANUMERIC, 36)}") for n in range(20)
    ]
    non_secrets = [
        random_text(1, 40).replace(" ", "")[:21],
        made_up(2, ALPHANUMERIC, 40),
        "4" * 21,
    ]
    non_secrets += [
        "/usr/share/some/long/path",
        "AbstractSingletonProxy",
        "INTERNATIONALISATION",
    ]
    leaks = [f"see {token}." for _, token in bare_secrets]
    docs = documents(spark, enumerate(leaks + non_secrets + assignment_texts))

    detected = find_secrets_by_doc(docs, learn_formats(docs))
    assert [detected.pop(doc_id) for doc_id in range(len(bare_secrets))] == [
        [secret] for secret in bare_secrets
    ]
    assert list(detected.values()) == [
        [("assign", text[-21:])] for text in assignment_texts
    ]


def test_learned_formats_match_full_span_of_short_dotted_and_padded_secrets(spark):
    generators = {
        "short": lambda n: f"zq_{made_up(n, HEX, 6)}",
        "dotted": lambda n: f"SG.{made_up(n, HEX, 8)}.{made_up(n, 'WXYZ', 8)}",
        "padded": lambda n: f"Qk{made_up(n, HEX, 20)}==",
    }
    examples = [
        (kind, generate(n))
        for kind, generate in generators.items()
        for n in range(1, 400)
    ]
    templates = [
        "see {} now",
        "see {}.",
        "name={}",
        "https://host.example/api/{}/raw",
    ] * 50
    leaks = [
        (kind, generate(0), template)
        for kind, generate in generators.items()
        for template in templates
    ]
    texts = [template.format(secret) for _, secret, template in leaks]
    docs = documents(
        spark, enumerate([*texts, random_text(1, 2000), "www.example.org a==b v1.2.3"])
    )
    formats = learn_formats(docs, make_df(spark, "kind string, value string", examples))
    assert find_secrets_by_doc(docs, formats) == {
        n: [leak[:2]] for n, leak in enumerate(leaks)
    }


def test_detects_secret_in_url_path(spark):
    token = f"ghp_{made_up(1, ALPHANUMERIC, 36)}"
    urls = [
        f"https://host.example/api/{segment}/raw"
        for segment in (token, "a-rather-long-page-name")
    ]
    docs = documents(spark, enumerate(urls))
    assert find_secrets_by_doc(docs, learn_formats(docs)) == {
        0: [("github_token", token)]
    }


def test_detects_secret_repeated_across_many_documents(spark):
    token = f"npm_{made_up(1, ALPHANUMERIC, 36)}"
    docs = documents(
        spark,
        [(n, random_text(n, 50) if n % 3 else f"use {token}") for n in range(900)],
    )
    expected = dict.fromkeys(range(0, 900, 3), [("npm_token", token)])
    assert find_secrets_by_doc(docs, learn_formats(docs)) == expected


def test_format_length_bounds_include_unsampled_values(spark):
    values = [f"zq_{made_up(n, HEX, 20 if n else 900)}" for n in range(300)]
    examples_df = make_df(
        spark, "kind string, value string", [("own", value) for value in values]
    )
    token = f"zq_{made_up(-1, HEX, 500)}"
    formats = learn_formats(documents(spark), examples_df, max_examples=100)
    assert formats.best_format(token, min_bits=12)[0] == "own"


def test_handles_edge_case_rows(spark):
    nested_secret_text = f"token=x{made_up(1, HEX, 30)}y and {made_up(2, HEX, 30)}"
    docs = documents(
        spark,
        [
            *EDGE_CASE_ROWS,
            (7, f"{LONG_TEXT} password=made-up"),
            (8, nested_secret_text),
        ],
    )
    examples_df = make_df(
        spark, "kind string, value string", [(None, "a"), ("kind", None), ("few", "")]
    )
    formats = learn_formats(docs, examples_df)
    span_counts_df = find_secrets(docs, formats).selectExpr("doc_id", "size(spans)")
    assert row_multiset(span_counts_df) == row_multiset(
        [*((doc_id, 0) for doc_id, _ in EDGE_CASE_ROWS), (7, 1), (8, 3)]
    )

    redacted_df = redact_secrets(docs, formats)
    assert redacted_df.dtypes == docs.dtypes
    expected_redacted = [
        (7, f"{LONG_TEXT} password=[SECRET]"),
        (8, "token=[SECRET] and [SECRET]"),
    ]
    assert row_multiset(redacted_df, "doc_id", "text") == row_multiset(
        EDGE_CASE_ROWS + expected_redacted
    )


def test_handles_empty_input(spark):
    assert find_secrets(documents(spark), learn_formats(documents(spark))).isEmpty()
