"""Detect and redact secrets using regex rules and formats inferred from labelled credentials.

The rules match secrets with explicit markers, such as ``password=...``. These matches, together
with examples of published token formats, are the training data for one automaton per secret kind.
Each candidate token is then scored by the log-likelihood ratio of its best format against ordinary
text, which detects the same kinds of secret when no marker is present.
"""

import math
import random
import re
import string
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache, partial
from itertools import product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    collect_list,
    explode,
    lit,
    regexp_extract_all,
    regexp_replace,
)

from keelwatch.llm.arrays import code_points, slice_batches
from keelwatch.llm.automata import Automaton, infer_automaton
from keelwatch.llm.corpus import sanitize_text, texts, unnest_document, nest_document
from keelwatch.operators.dedup import top_n_per_key
from keelwatch.sources.scratch import workspace

_KEYWORD_PATTERN = "(?i:password|passwd|secret|token|api_?key)"
# Maps each secret kind to its regex, whose group captures the secret, and its minimum length.
RULES = {
    "assign": (rf"""{_KEYWORD_PATTERN}["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""", 6),
    "access": (r"(AKIA[A-Z0-9]+)", 20),
    "hex": (r"([0-9a-f]{24,})", 24),
}
INFERRED = "inferred"
PLACEHOLDER = "[SECRET]"

_ALPHANUMERIC = string.ascii_letters + string.digits
_ALPHABET = _ALPHANUMERIC + "+/_-"
_WORD_CHARS = frozenset(_ALPHABET) - {"/"}
_MAX_WORD_LENGTH = 15
_NUM_SYMBOLS = len(_ALPHABET) + 1

# Published token formats: (prefixes, alphabet of the random suffix, suffix lengths).
_PUBLISHED_FORMATS = {
    "aws_access_key": (("AKIA", "ASIA"), string.ascii_uppercase + string.digits, (16,)),
    "github_token": (("ghp_", "gho_", "ghs_", "ghu_"), _ALPHANUMERIC, (36,)),
    "github_fine_grained_token": (("github_pat_",), _ALPHANUMERIC + "_", (82,)),
    "gitlab_token": (("glpat-",), _ALPHANUMERIC + "_-", (20,)),
    "google_api_key": (("AIza",), _ALPHANUMERIC + "_-", (35,)),
    "json_web_token": (("eyJ",), _ALPHANUMERIC + "_-", (17, 33, 60, 250, 4000)),
    "npm_token": (("npm_",), _ALPHANUMERIC, (36,)),
    "slack_token": (("xoxb-", "xoxp-"), _ALPHANUMERIC + "-", (30, 70)),
    "stripe_key": (("sk_live_", "sk_test_"), _ALPHANUMERIC, (24, 99)),
}


class Span(NamedTuple):
    """A secret at code point offsets ``[start, end)``. Inferred spans have a format and a score.

    The full match, including any keyword before the secret, begins at ``match_start``.
    """

    kind: str
    start: int
    end: int
    match_start: int
    format: str | None = None
    bits: float | None = None


_SPANS_SCHEMA = (
    "array<struct<kind: string, start: int, end: int, match_start: int,"
    " format: string, bits: double>>"
)


@dataclass(frozen=True)
class SecretFormats:
    """An automaton and length range per secret kind, plus background bigram log2 probabilities."""

    automata: dict[str, tuple[Automaton, range]]
    ordinary: np.ndarray

    def best_format(self, token: str, min_bits: float) -> tuple[str, float] | None:
        """Return the token's most likely format and score, or None if it scores below ``min_bits``.

        The score is the log-likelihood ratio, in bits, against the more likely of two baselines:
        a word from this corpus, or a uniformly random number or string.
        """
        likelihoods = (
            (automaton.log_likelihood(token), name)
            for name, (automaton, lengths) in self.automata.items()
            if len(token) in lengths
        )
        best, name = max(likelihoods, default=(-math.inf, ""))
        random_baseline = -(len(token) + 1) * math.log2(
            11 if token.isdigit() else _NUM_SYMBOLS
        )
        if best - random_baseline < min_bits:
            return None
        symbols = [0, *(_ALPHABET.find(character) + 1 for character in token), 0]
        score = best - max(
            random_baseline, float(self.ordinary[symbols[:-1], symbols[1:]].sum())
        )
        return (name, score) if score >= min_bits else None


def _min_secret_length(automata: dict[str, tuple[Automaton, range]]) -> int:
    min_lengths = (max(lengths.start, 1) for _, lengths in automata.values())
    return min(min_lengths, default=_MAX_WORD_LENGTH + 1)


def _get_alphabet(automata: dict[str, tuple[Automaton, range]]) -> set[str]:
    states = (state for automaton, _ in automata.values() for state in automaton.moves)
    return set(_ALPHABET).union(*map("".join, states))


def _build_token_pattern(automata: dict[str, tuple[Automaton, range]]) -> str:
    """Build a regex matching character runs that could contain a secret in any known format."""
    return f"[{re.escape(''.join(sorted(_get_alphabet(automata))))}]{{{_min_secret_length(automata)},}}"


def extract_rule_examples(docs: DataFrame) -> DataFrame:
    """Return the ``kind`` and ``value`` of every secret matched by the rules."""

    def extract_values(batches) -> Iterator[pa.RecordBatch]:
        schema = pa.schema({"kind": pa.string(), "value": pa.string()})
        for batch in batches:
            examples = [
                {"kind": span.kind, "value": text[span.start : span.end]}
                for text, spans in _find_rule_spans(batch["text"])
                for span in spans
            ]
            yield pa.RecordBatch.from_pylist(examples, schema)

    return (
        texts(docs)
        .select("text")
        .mapInArrow(extract_values, "kind string, value string")
    )


def generate_synthetic_examples(spark: SparkSession, per_kind: int = 1000) -> DataFrame:
    """Generate random ``(kind, value)`` rows in published formats. None is a real credential."""
    rng = random.Random(0)

    def generate_token(
        prefixes: tuple[str, ...], alphabet: str, lengths: tuple[int, ...]
    ) -> str:
        return rng.choice(prefixes) + "".join(
            rng.choices(alphabet, k=rng.choice(lengths))
        )

    examples = [
        {"kind": kind, "value": generate_token(*spec)}
        for kind, spec in _PUBLISHED_FORMATS.items()
        for _ in range(per_kind)
    ]
    return spark.createDataFrame(pa.Table.from_pylist(examples))


def learn_formats(
    docs: DataFrame,
    labelled: DataFrame | None = None,
    max_examples: int = 1000,
    max_example_chars: int = 256,
    min_examples: int = 5,
) -> SecretFormats:
    """Fit a format per kind in ``labelled (kind, value)`` and a background model on all ``docs``.

    The examples default to the rule matches in ``docs`` plus the published formats. Each kind is
    fitted on a hash sample of at most ``max_examples`` distinct values no longer than
    ``max_example_chars``, and skipped if it has fewer than ``min_examples``. Its length range is
    computed from all its values, not just the sample. Nulls are ignored.
    """
    if labelled is None:
        labelled = extract_rule_examples(docs).unionByName(
            generate_synthetic_examples(docs.sparkSession)
        )
    length = F.length("value")
    with workspace(docs.sparkSession, "formats") as checkpoint:
        distinct = checkpoint(labelled.select("kind", "value").dropna().distinct())
        eligible = distinct.filter(length <= max_example_chars)
        sampled = top_n_per_key(
            eligible, ["kind"], "xxhash64(value), value", max_examples
        )
        samples_by_kind = sampled.groupBy("kind").agg(collect_list("value"))
        lengths = distinct.groupBy("kind").agg(F.min(length), F.max(length))
        training_sets = sorted(samples_by_kind.join(lengths, "kind").collect())
    automata = {
        kind: (infer_automaton(values), range(min_len, max_len + 1))
        for kind, values, min_len, max_len in training_sets
        if len(values) >= min_examples
    }

    deduplicated = _deduplicate_tokens(texts(docs).select("text"), automata)
    partial_counts = deduplicated.mapInArrow(
        _count_symbol_pairs, "pair long, count long"
    )
    counts = np.ones((_NUM_SYMBOLS, _NUM_SYMBOLS))
    for pair, count in partial_counts.groupBy("pair").sum("count").collect():
        counts.flat[pair] += count
    log_probs = np.log2(counts / counts.sum(axis=1, keepdims=True))
    # Separator runs are not counted; use a uniform probability so punctuation is not penalized.
    log_probs[0, 0] = -math.log2(_NUM_SYMBOLS)
    return SecretFormats(automata, log_probs)


def _deduplicate_tokens(
    df: DataFrame, automata: dict[str, tuple[Automaton, range]]
) -> DataFrame:
    """Deduplicate candidate tokens so that repeated secrets do not bias the background model."""
    if _min_secret_length(automata) > _MAX_WORD_LENGTH and _get_alphabet(
        automata
    ) == set(_ALPHABET):
        return df
    pattern = lit(_build_token_pattern(automata))
    tokens = df.select(explode(regexp_extract_all("text", pattern, 0))).distinct()
    return df.select(regexp_replace("text", pattern, lit(" ")).alias("text")).union(
        tokens
    )


def _count_symbol_pairs(batches) -> Iterator[pa.RecordBatch]:
    """Count symbol bigrams, mapping separators and runs too long to be words to symbol 0."""
    symbol_lookup = np.zeros(256, np.int16)
    symbol_lookup[list(_ALPHABET.encode())] = range(1, _NUM_SYMBOLS)
    counts = np.zeros(_NUM_SYMBOLS**2, np.int64)
    for batch in slice_batches(batches, "text"):
        padded = pc.binary_join_element_wise("", batch["text"], "", " ")
        symbols = symbol_lookup.take(code_points(padded).values, mode="clip")
        gaps = np.diff(np.flatnonzero(symbols == 0), append=len(symbols))
        symbols[np.repeat(gaps > _MAX_WORD_LENGTH + 1, gaps)] = 0
        counts += np.bincount(
            symbols[:-1] * _NUM_SYMBOLS + symbols[1:], minlength=len(counts)
        )
    seen = np.flatnonzero(counts[1:]) + 1
    yield pa.record_batch({"pair": seen, "count": counts[seen]})


def find_secrets(
    docs: DataFrame, formats: SecretFormats, min_bits: float = 12.0
) -> DataFrame:
    """Return each row's ``doc_id`` and ``spans`` (see :class:`Span`), sorted by start, then rule.

    Each rule yields its leftmost non-overlapping matches that meet its minimum length; matches of
    different rules may overlap. Any other token that fits the formats' lengths and alphabet is
    added as ``inferred`` if it scores at least ``min_bits``. Otherwise it is split on delimiters
    such as slashes and dots, and its parts are scored. Null text has no spans. Null and duplicate
    document ids are preserved.
    """
    return texts(docs).select(
        "doc_id", _detect_spans("text", formats, min_bits).alias("spans")
    )


def redact_secrets(
    docs: DataFrame, formats: SecretFormats, min_bits: float = 12.0
) -> DataFrame:
    """Replace the spans detected by :func:`find_secrets` with a placeholder.

    All rows and columns are preserved. Texts without secrets, including nulls, are unchanged.
    """

    @arrow_udf("string")
    def redact_batch(strings: pa.Array) -> pa.Array:
        scanned = _find_all_spans(strings, formats, min_bits)
        redacted = [_redact(text, spans) if spans else None for text, spans in scanned]
        return pa.array(redacted, pa.string())

    return unnest_document(
        nest_document(docs),
        coalesce(redact_batch(sanitize_text("doc.text")), "doc.text"),
    )


def _detect_spans(
    text: Column | str, formats: SecretFormats, min_bits: float
) -> Column:
    @arrow_udf(_SPANS_SCHEMA)
    def find_spans(strings: pa.Array) -> pa.Array:
        types = (
            pa.string(),
            pa.int32(),
            pa.int32(),
            pa.int32(),
            pa.string(),
            pa.float64(),
        )
        spans_by_row = [
            spans for _, spans in _find_all_spans(strings, formats, min_bits)
        ]
        return pa.array(spans_by_row, pa.list_(pa.struct(zip(Span._fields, types))))

    return find_spans(text)


def _find_rule_spans(strings: pa.Array) -> Iterator[tuple[str, list[Span]]]:
    contents = strings.to_pylist()
    spans = [[] for _ in range(len(strings))]
    for kind, (pattern, min_len) in RULES.items():
        # Prefilter with RE2, which rejects most texts much faster than Python's regex engine.
        for row in np.flatnonzero(pc.match_substring_regex(strings, pattern)):
            matches = re.finditer(pattern, contents[row], re.ASCII)
            spans[row] += (
                Span(kind, *m.span(1), m.start())
                for m in matches
                if len(m[1]) >= min_len
            )
    return zip(contents, spans)


def _find_all_spans(
    strings: pa.Array, formats: SecretFormats, min_bits: float
) -> Iterator[tuple[str, list[Span]]]:
    pattern = re.compile(_build_token_pattern(formats.automata))
    min_len = _min_secret_length(formats.automata)
    best_format = lru_cache(1 << 16)(partial(formats.best_format, min_bits=min_bits))
    for text, spans in _find_rule_spans(strings):
        covered = np.zeros(len(text), bool)
        for span in spans:
            covered[span.start : span.end] = True
        for span in _find_inferred_spans(pattern.finditer(text), min_len, best_format):
            if not covered[span.start : span.end].all():
                covered[span.start : span.end] = True
                spans.append(span)
        yield text, sorted(spans, key=lambda span: span.start)


def _find_inferred_spans(
    tokens: Iterator[re.Match],
    min_len: int,
    best_format: Callable[[str], tuple[str, float] | None],
) -> Iterator[Span]:
    for token in tokens:
        for start, end in _find_candidate_ranges(token, min_len):
            if best_match := best_format(token.string[start:end]):
                yield Span(INFERRED, start, end, start, *best_match)


def _find_candidate_ranges(token: re.Match, min_len: int) -> list[tuple[int, int]]:
    """Return the ranges within a token that could be a secret, longest first.

    Punctuation may be part of the secret, a delimiter, or both, as in ``name=value==`` or at the
    end of a sentence. Each segment is therefore also tried without its first and last field.
    """
    if _WORD_CHARS.issuperset(token[0]):
        return [token.span()]
    text = token.string
    pending = {token.span()}
    visited = set()
    candidates = set()
    while pending:
        start, end = segment = pending.pop()
        visited.add(segment)
        starts, ends = {start}, {end}
        for delimiter in set(text[start:end]) - _WORD_CHARS:
            fields = re.compile(f"[^{re.escape(delimiter)}]+").finditer(
                text, start, end
            )
            spans = [field.span() for field in fields]
            starts.update(first for first, _ in spans[:2])
            ends.update(last for _, last in spans[-2:])
            pending |= {
                (first, last) for first, last in spans if last - first >= min_len
            } - visited
        candidates.update(
            span for span in product(starts, ends) if span[1] - span[0] >= min_len
        )
    return sorted(candidates, key=lambda span: (span[0] - span[1], span))


def _redact(text: str, spans: list[Span]) -> str:
    segments, cursor = [], 0
    for span in spans:
        if span.start > cursor or not segments:
            segments.append(text[cursor : span.start])
        cursor = max(cursor, span.end)
    return PLACEHOLDER.join([*segments, text[cursor:]])
