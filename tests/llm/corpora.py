"""Small synthetic corpora for the tests."""

import random
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from keelwatch.llm import buckets
from tests.helpers import make_df

# Column names that the operators use internally.
CLASHING_COLUMNS = (
    "a.b bucket count digest doc first fingerprint ids key label licence line lines node payload "
    "place quality rank remaining removed row score site size spans words"
).split()


def random_text(seed: int, num_words: int) -> str:
    """Generate a text of random pseudo-words, deterministic for a given seed."""
    rng = random.Random(seed)
    syllables = "an ble er ing on re sh st th tion wh ñe çu".split()
    word_syllables = (
        rng.choices(syllables, k=rng.randint(1, 4)) for _ in range(num_words)
    )
    return " ".join(map("".join, word_syllables))


LONG_TEXT = random_text(0, 250_000)
# Null, empty, blank and very long texts; duplicate rows; duplicate and null IDs.
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \n\t"),
    (4, LONG_TEXT),
    (5, "a repeated row"),
    (5, "a repeated row"),
    (6, "one text"),
    (6, "and another under the same id"),
    (None, "a text without an id"),
    (None, None),
]


def with_clashing_columns(df: DataFrame) -> DataFrame:
    """Add extra columns whose names may collide with the operators' internal columns."""
    extra_columns = (
        lit("extra").alias(name) for name in CLASHING_COLUMNS if name not in df.columns
    )
    return df.select("*", *extra_columns)


def documents(spark, rows: Iterable[tuple] = ()) -> DataFrame:
    """Create a DataFrame of ``(doc_id, text)`` rows, with extra columns to test name collisions."""
    return with_clashing_columns(make_df(spark, "doc_id long, text string", rows))


def brute_force_components(items: Sequence, is_linked: Callable) -> list[int]:
    """Label each item with the smallest index in its connected component, by comparing all pairs."""
    labels = list(range(len(items)))
    for i, item in enumerate(items):
        for j in range(i):
            if labels[j] != labels[i] and is_linked(items[j], item):
                low, high = sorted((labels[j], labels[i]))
                labels = [low if label == high else label for label in labels]
    return labels


def record_tile_assignments(monkeypatch) -> list[int]:
    """Reduce the tile size, and record the number of tile assignments in each similarity join."""
    counts, assign_tiles = [], buckets._seats

    def count_assignments(*dfs: DataFrame) -> DataFrame:
        counts.append(assign_tiles(*dfs).count())
        return assign_tiles(*dfs)

    monkeypatch.setattr(buckets, "CHUNK_MEMBERS", 8)
    monkeypatch.setattr(buckets, "_seats", count_assignments)
    return counts
