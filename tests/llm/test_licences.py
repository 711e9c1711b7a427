"""Tests that licence detection matches equivalent variants and rejects modified terms."""

import random
import re
import textwrap
from importlib.resources import files
from pathlib import Path

import pytest
from pyspark.sql.functions import coalesce

from keelwatch.llm.known_licences import known_licences
from keelwatch.llm.licences import canonicalize_text, canonical_digest, scan_licences
from tests.helpers import row_multiset, make_df
from tests.llm.corpora import LONG_TEXT, EDGE_CASE_ROWS, documents

TEXTS = files("keelwatch.llm") / "licence_texts"
SYSTEM_LICENCES_DIR = Path("/usr/share/common-licenses")
MIT, BSD = ((TEXTS / f"{name}.txt").read_text() for name in ("MIT", "BSD-3-Clause"))


@pytest.fixture
def own_catalogue(spark):
    # Fictional licences.
    valid_rows = [
        ("Own", "Do as you like."),
        ("Own", "do as you like"),
        ("Alias", "DO AS YOU LIKE"),
    ]
    invalid_rows = [("Blank", " - "), (None, "one text"), ("Lost", None)]
    return make_df(spark, "licence string, text string", valid_rows + invalid_rows)


def test_canonicalize_text(spark):
    # The copyright holders are fictional.
    cases = {
        "The  LICENCE, sub-licensed;\r\n'Authorised'": "thelicensesublicensedauthorized",
        "Copyright (c) 2020 A. Person\nAll rights reserved.\nTerms": "terms",
        " * © Someone\n// Copyright Example Ltd\n# (C) 1999 B\nTerms": "terms",
        "the above\ncopyright notice": "theabovecopyrightnotice",
        "1. First & only\n(b) copyright\nowner 2.0": "firstandonlycopyrightholder20",
    }
    result_df = documents(spark, enumerate(cases)).select(
        "text", canonicalize_text("text")
    )
    assert row_multiset(result_df) == row_multiset(cases.items())


def test_matches_equivalent_variants_and_rejects_modified_terms(spark):
    rewrapped = textwrap.fill(MIT, 37, initial_indent=" * ", subsequent_indent=" * ")
    bulleted = BSD.replace("1.", "*").replace("2.", "*").replace("3.", "*")
    cases = {
        f"The MIT Licence\n\nCopyright (c) 2031 Made Up\n\n{MIT.upper()}": (
            "MIT",
            "MIT",
        ),
        f"/*\n{rewrapped}\n */": ("MIT", "MIT"),
        bulleted.replace("HOLDER OR", "OWNER OR"): ("BSD-3-Clause", "BSD-3-Clause"),
        MIT.replace("without restriction", "with restriction"): (None, ""),
        MIT[:-60]: (None, ""),
        "Prose.\nReleased under the MIT licence!\nSPDX-License-Identifier: ISC": (
            None,
            "ISC,MIT",
        ),
        "Prose.\n\nThis work is licensed\nunder CC BY-NC 4.0\n\nMore.": (
            None,
            "CC-BY-NC-4.0",
        ),
        "This is not released under the MIT License.": (None, ""),
    }
    result_df = scan_licences(documents(spark, enumerate(cases)), known_licences(spark))
    expected = ((doc_id, *matches) for doc_id, matches in enumerate(cases.values()))
    assert row_multiset(result_df, "doc_id", "licence", "licences") == row_multiset(
        expected
    )


def test_detects_multi_paragraph_licence_embedded_in_document(spark):
    grant, condition, warranty = (
        " ".join(paragraph.split()) for paragraph in MIT.split("\n\n")
    )
    commented = textwrap.indent(MIT, " * ", lambda line: True)
    cases = {
        f"/*\n * Copyright 2031 Made Up\n *\n{commented} */\nint main() {{}}": "MIT",
        f"Read me\n\n{BSD}\nAnd for the icons:\n\n{MIT}\n{MIT}\nThanks": "BSD-3-Clause,MIT",
        "\n".join(["About", grant, condition, warranty, "Contact"]): "MIT",
        "\n\n".join([condition, grant, condition, warranty]): "MIT",
        "\n\n".join([grant, "Not for commercial use.", condition, warranty]): "",
        "\n\n".join([condition, grant, warranty]): "",
        "\n\n".join(["About", grant, condition]): "",
    }
    result_df = scan_licences(
        documents(spark, [*enumerate(cases)] * 3), known_licences(spark)
    )
    expected = ((doc_id, None, names) for doc_id, names in enumerate(cases.values()))
    assert row_multiset(result_df, "doc_id", "licence", "licences") == row_multiset(
        expected
    )


@pytest.mark.skipif(
    not SYSTEM_LICENCES_DIR.is_dir(), reason="This system keeps no licence texts"
)
def test_published_licences_match_as_whole_documents(spark):
    names = {
        "GPL-2": "GPL-2.0",
        "GPL-3": "GPL-3.0",
        "LGPL-3": "LGPL-3.0",
        "BSD": "BSD-3-Clause",
    }
    names |= {
        name: name
        for name in ("Apache-2.0", "CC0-1.0", "LGPL-2.1", "MPL-1.1", "MPL-2.0")
    }
    cases = {
        (SYSTEM_LICENCES_DIR / file).read_text(): licence
        for file, licence in names.items()
    }
    for text, licence in list(cases.items()):
        # The copyright holder is fictional.
        filled_in = text.replace(
            "[yyyy] [name of copyright owner]", "2031 Made Up Ltd."
        )
        cases[textwrap.indent(filled_in.replace("License", "Licence"), "# ")] = licence
    results = scan_licences(
        documents(spark, enumerate(cases)), known_licences(spark)
    ).collect()
    assert row_multiset((row.doc_id, row.licence) for row in results) == row_multiset(
        enumerate(cases.values())
    )
    assert not any("Reserved" in row.licences for row in results)


def test_strips_copyright_notice_and_preserves_rest_of_line(spark):
    # The copyright holders are fictional.
    cases = {
        "Copyright (c) 2020 Made Up " + " ".join(MIT.split()): ("MIT", "MIT"),
        "MIT License Copyright (c) 2020 Made Up. "
        + " ".join(MIT.split()): ("MIT", "MIT"),
        f"Copyright 2013-present, Foo, Inc. and its affiliates.\n© 2020 jd\n{MIT}": (
            "MIT",
            "MIT",
        ),
        "Copyright 2020 Foo. Licensed under the MIT License.": ("MIT", "MIT"),
        f"{MIT}\nCopyright Holder forbids all commercial use.": (None, "MIT"),
        f"Copyright 2020 Foo. NO COMMERCIAL USE\n\n{MIT}": (None, "MIT"),
        "Prose.\nCopyright 2020 Foo\nAll rights reserved.": (None, ""),
        "Prose.\nAll rights reserved.": (None, "LicenseRef-All-Rights-Reserved"),
    }
    result_df = scan_licences(documents(spark, enumerate(cases)), known_licences(spark))
    expected = ((doc_id, *matches) for doc_id, matches in enumerate(cases.values()))
    assert row_multiset(result_df, "doc_id", "licence", "licences") == row_multiset(
        expected
    )


def test_join_matches_brute_force_search_over_paragraph_spans(spark):
    def normalize(paragraphs: list[str]) -> list[str]:
        return [re.sub("[^a-z]", "", paragraph.lower()) for paragraph in paragraphs]

    # Fictional licence terms.
    rng = random.Random(1)
    terms = ["Use it", "use-it!", "Share it", "SHARE IT.", "Keep it"]
    licences = {"A": terms[4:], "B": terms[1:3], "C": terms[::2], "D": terms[:2]}
    docs = [rng.choices(terms, k=rng.randint(1, 6)) for _ in range(200)]
    expected = []
    for doc_id, doc_paragraphs in enumerate(map(normalize, docs)):
        spans = [
            doc_paragraphs[start:end]
            for end in range(len(doc_paragraphs) + 1)
            for start in range(end)
        ]
        matches = [
            name
            for name, paragraphs in licences.items()
            if normalize(paragraphs) in spans
        ]
        full_match = next(
            (name for name in matches if normalize(licences[name]) == doc_paragraphs),
            None,
        )
        expected.append((doc_id, full_match, ",".join(matches)))

    catalogue = [
        (name, "\n\n".join(paragraphs)) for name, paragraphs in licences.items()
    ]
    input_df = documents(spark, enumerate(map("\n\n".join, docs)))
    result_df = scan_licences(
        input_df, make_df(spark, "licence string, text string", catalogue)
    )
    assert row_multiset(result_df, "doc_id", "licence", "licences") == row_multiset(
        expected
    )


def test_known_licences_have_unique_digests(spark):
    digest = coalesce("digest", canonical_digest("text")).alias("digest")
    digests_df = known_licences(spark).select("licence", digest)
    assert max(row_multiset(digests_df.distinct(), "digest").values()) == 1


def test_handles_edge_case_rows(spark, own_catalogue):
    rows = [*EDGE_CASE_ROWS, (7, f"{LONG_TEXT}\ndo as you like"), (8, "Do as you like")]
    result_df = scan_licences(documents(spark, rows), own_catalogue)
    unmatched_rows = [(doc_id, None, "") for doc_id, _ in set(EDGE_CASE_ROWS)]
    expected = [*unmatched_rows, (7, None, "Alias,Own"), (8, "Alias", "Alias,Own")]
    assert row_multiset(result_df, "doc_id", "licence", "licences") == row_multiset(
        expected
    )


def test_handles_empty_input_and_empty_catalogue(spark, own_catalogue):
    assert scan_licences(documents(spark), own_catalogue).isEmpty()
    unmatched_df = scan_licences(documents(spark, [(1, MIT)]), own_catalogue.limit(0))
    assert row_multiset(unmatched_df, "licences") == row_multiset([""])
