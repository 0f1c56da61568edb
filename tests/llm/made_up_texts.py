"""Synthetic text generators and reference implementations for testing the operators."""

import random

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

SYLLABLES = "ba be ki ko lu la mi mo nu ne pa pe ri ro su sa ti tu vo ve ña ße".split()

# Names that the operators use for their intermediate columns.
CONFLICTING_COLUMN_NAMES = (
    """row place content digest route salt line lines kept document node root bucket
    ring offset shard weight n_shards range key hash a.b""".split()
)


def generate_text(rng: random.Random, n_words: int) -> str:
    """Generate ``n_words`` random words of one to four syllables each."""
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def apply_random_edits(
    rng: random.Random, text: str, n_edits: int, alphabet: str = "xyz"
) -> str:
    """Apply random single-character insertions, deletions and substitutions to ``text``."""
    for _ in range(n_edits):
        pos = rng.randint(0, len(text))
        n_inserted, n_deleted = rng.choice([(1, 0), (0, 1), (1, 1)])
        text = text[:pos] + rng.choice(alphabet) * n_inserted + text[pos + n_deleted :]
    return text


def documents(
    spark: SparkSession, rows: list[tuple], n_partitions: int = 3
) -> DataFrame:
    """Create a DataFrame of ``doc_id`` and ``text``, plus extra columns to test name collisions."""
    columns = {
        "doc_id": pa.array([row[0] for row in rows], pa.int64()),
        "text": pa.array([row[1] for row in rows], pa.string()),
    }
    df = spark.createDataFrame(pa.table(columns)).repartition(n_partitions)
    return df.select(
        "*", *[lit("mine").alias(name) for name in CONFLICTING_COLUMN_NAMES]
    )


def assert_extra_columns_preserved(rows: list) -> None:
    """Assert that the extra columns added by :func:`documents` are unchanged."""
    assert {row[name] for row in rows for name in CONFLICTING_COLUMN_NAMES} == {"mine"}


def edit_distance(pattern: str, text: str, anywhere: bool = False) -> int:
    """Return the Levenshtein distance to ``text`` or, if ``anywhere``, to its closest substring."""
    text_chars = np.array(list(text), dtype="U1")
    offsets = np.arange(len(text) + 1)
    costs = offsets * (not anywhere)
    for char in pattern:
        next_costs = costs + 1
        next_costs[1:] = np.minimum(next_costs[1:], costs[:-1] + (text_chars != char))
        costs = np.minimum.accumulate(next_costs - offsets) + offsets
    return int(costs.min() if anywhere else costs[-1])
