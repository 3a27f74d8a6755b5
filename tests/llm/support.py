"""Helpers for building small synthetic test corpora."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import get_physical_plan
from wardtally.llm.corpus import DOCUMENTS_SCHEMA
from wardtally.operators.frames import create_local_df

_SYLLABLES = (
    "ba ce di fo gu ha je ki lo mu na pe qui ro su ta ve wi xo zu ré ñu".split()
)

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "doc id row_hash copies rows _turn kept score size weight target key sum content digest slice "
    "origin words line rule start host path prefix verdict repeats bucket component ids fields "
    "label"
).split()


def generate_text(seed: int, num_words: int) -> str:
    """Generate ``num_words`` random words, grouped into sentences and lines."""
    rng = random.Random(seed)
    text = ""
    for _ in range(num_words):
        word = "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3)))
        text += word.capitalize() if text[-2:] in ("", ". ", ".\n") else word
        text += rng.choices([" ", ", ", ". ", ".\n"], [40, 3, 4, 1])[0]
    return text.strip()


EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n"),
    (4, "one"),
    (
        5,
        "Ünïcode 😀 text\u00a0with\u2003odd spaces,  it's <|endoftext|> 漢字。 done.\n\nNext",
    ),
    (6, generate_text(6, 40_000)),
    (7, generate_text(7, 30)),
    (7, generate_text(7, 30)),
    (8, generate_text(8, 30)),
    (8, generate_text(80, 30)),
    (None, generate_text(9, 30)),
    (-(2**62), generate_text(10, 30)),
]


def documents(
    spark: SparkSession, rows: Iterable[Sequence], partitions: int = 3
) -> DataFrame:
    """Create a documents DataFrame from ``(doc_id, text)`` or ``(doc_id, text, source)`` rows."""
    full_rows = [
        (doc_id, text, "en", *(rest or ["web"]), len(text or ""))
        for doc_id, text, *rest in rows
    ]
    return create_local_df(spark, full_rows, DOCUMENTS_SCHEMA).repartition(partitions)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns that collide with internal names, plus a map column with a dot in its name."""
    extra_columns = {
        name: F.lit(name) for name in CONFLICTING_COLUMNS if name not in df.columns
    }
    return df.withColumns({**extra_columns, "a.b": F.create_map(F.lit("k"), F.lit(1))})


def assert_native_plan(df: DataFrame) -> None:
    """Assert that the physical plan has no Python UDFs, Cartesian products or nested loop joins."""
    plan = get_physical_plan(df)
    assert not [
        n for n in ("Python", "Pandas", "Arrow", "Cartesian", "NestedLoop") if n in plan
    ]
