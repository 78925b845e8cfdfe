"""Synthetic data for the corpus tests and pure-Python reference implementations of shared operator logic."""

import random
import re
import string
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadsieve.sources.literals import create_literal_df

# Column names that the operators use internally.
COLLIDING_COLUMN_NAMES = (
    "row rows key listed size score draw copies count digest node class range bytes kept target tags found "
    "text_hash fingerprint people pattern original payload _word _bits"
).split()

_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def make_df(
    spark: SparkSession, rows: Iterable[Sequence], ddl: str, partitions: int = 3
) -> DataFrame:
    """Create a repartitioned DataFrame with extra columns that collide with the operators' internal names."""
    df = create_literal_df(spark, rows, ddl).repartition(partitions)
    return df.withColumns(
        {
            name: F.lit("extra")
            for name in COLLIDING_COLUMN_NAMES
            if name not in df.columns
        }
    )


def documents(
    spark: SparkSession, rows: Iterable[Sequence], partitions: int = 3
) -> DataFrame:
    return make_df(spark, rows, "doc_id bigint, text string", partitions)


def generate_words(seed: int | str, num_words: int) -> list[str]:
    """Generate synthetic words, nearly all of them distinct."""
    rng = random.Random(seed)
    syllables = [
        consonant + vowel for consonant in "bdfgklmnprst" for vowel in "aeioué"
    ]
    return [
        "".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(num_words)
    ]


def tokenize(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(_ASCII_LOWER)
    )


def classes_of(nodes: Iterable, edges: Iterable[tuple]) -> dict:
    """Map each node to the set of nodes in its connected component."""
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components |= dict.fromkeys(merged, merged)
    return components
