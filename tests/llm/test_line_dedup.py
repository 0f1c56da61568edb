"""Test line deduplication against brute-force pairwise comparison on synthetic data."""

import random

import pytest
from pyspark.sql.functions import lit

from fitloom.llm.line_dedup import drop_duplicate_lines
from tests.llm.made_up_texts import (
    assert_extra_columns_preserved,
    documents,
    edit_distance,
    apply_random_edits,
    generate_text,
)
from tests.support import assert_rows_equal

RESULT_COLUMNS = ["doc_id", "text", "lines_kept", "lines_removed"]


def brute_force_dedup(rows, max_edits):
    def is_near_duplicate(line, other):
        return (
            abs(len(line) - len(other)) <= max_edits
            and edit_distance(line, other) <= max_edits
        )

    seen_lines = set()
    for doc_id, text in sorted(rows):
        retained, n_removed = [], 0
        for line in text.split("\n"):
            if line.strip() and any(
                is_near_duplicate(line, other) for other in seen_lines
            ):
                n_removed += 1
            else:
                retained.append(line)
            seen_lines.update([line] if line.strip() else [])
        yield doc_id, "\n".join(retained), sum(
            bool(line.strip()) for line in retained
        ), n_removed


@pytest.mark.parametrize("max_edits", [0, 1, 2])
def test_removes_near_duplicates_of_any_earlier_line(spark, as_if_large, max_edits):
    rng = random.Random(max_edits)
    alphabet = "ab é🙂"
    bases = [
        "".join(rng.choices(alphabet, k=length))
        for length in [*range(12), 15, 16, 17, 26]
    ]

    def make_line():
        return apply_random_edits(
            rng, rng.choice(bases), rng.randint(0, max_edits + 2), alphabet
        )

    ids = rng.sample(range(-99, 99), 50)
    rows = [
        (
            doc_id,
            "\n".join([make_line(), "hot line", make_line(), make_line(), make_line()]),
        )
        for doc_id in ids
    ]
    result = drop_duplicate_lines(documents(spark, rows), max_edits)
    assert_rows_equal(result.select(RESULT_COLUMNS), brute_force_dedup(rows, max_edits))


def test_removes_paragraphs_differing_by_one_word(spark):
    words = generate_text(random.Random(2), 87).split()
    near_duplicates = [
        [*words[:40], "another", *words[41:]],
        words[1:],
        [*words, "another"],
    ]
    retained = [" ".join(words), "the door is open", "the door is closed"]
    retained += [" ".join(["first", *words[1:-1], "last"])]
    texts = [*retained, *map(" ".join, near_duplicates), " \t".join(words)]
    result = drop_duplicate_lines(documents(spark, list(enumerate(texts))))
    assert_rows_equal(
        result.select("doc_id", "text"), list(enumerate([*retained, "", "", "", ""]))
    )


@pytest.mark.parametrize("max_word_edits, min_words", [(1, 8), (2, 1)])
def test_word_level_dedup_matches_brute_force(
    spark, as_if_large, max_word_edits, min_words
):
    # Each character in a sequence encodes one word of a line.
    rng = random.Random(min_words)
    vocab = {"a": "ba", "b": "kilo", "c": "ña🙂", "d": "baba"}
    bases = [
        "".join(rng.choices("abcd", k=length)) for length in [*range(1, 12), 16, 17, 26]
    ]
    sequences = [
        apply_random_edits(rng, rng.choice(bases), rng.randint(0, 4), "abcd")
        for _ in range(150)
    ]
    sequences = [seq for seq in sequences if seq]

    def is_near_duplicate(seq, other):
        threshold = max_word_edits if min(len(seq), len(other)) >= min_words else 0
        return (
            abs(len(seq) - len(other)) <= threshold
            and edit_distance(seq, other) <= threshold
        )

    rows = [(i, " ".join(map(vocab.get, seq))) for i, seq in enumerate(sequences)]
    result = drop_duplicate_lines(
        documents(spark, rows), 0, max_word_edits=max_word_edits, min_words=min_words
    )
    expected = [
        (i, int(any(is_near_duplicate(seq, other) for other in sequences[:i])))
        for i, seq in enumerate(sequences)
    ]
    assert_rows_equal(result.select("doc_id", "lines_removed"), expected)


def test_handles_edge_case_rows(spark):
    long_line = generate_text(random.Random(0), 15_000)
    one_edit, two_edits = (
        long_line[:40_000] + long_line[40_001:],
        f"{long_line[:-9]}##{long_line[-7:]}",
    )
    rows = [
        (None, "shared\nwithout an id"),
        (1, None),
        (2, ""),
        (3, "shared\n\n \nshared!"),
    ]
    rows += [
        (4, "repeated"),
        (4, "repeated"),
        (4, "same id"),
        (5, long_line),
        (6, one_edit),
        (7, two_edits),
    ]
    rows += [(8, "one of very many lines\n" * 200_000)]
    df = documents(spark, rows).withColumn("LINES_KEPT", lit("replaced"))
    actual = drop_duplicate_lines(df).collect()
    expected = [(None, "without an id", 1, 1), (1, None, 0, 0), (2, "", 0, 0)]
    expected += [(3, "shared\n\n ", 1, 1), (4, "repeated", 1, 0), (4, "same id", 1, 0)]
    expected += [(5, long_line, 1, 0), (6, "", 0, 1), (7, two_edits, 1, 0)]
    expected += [(8, "one of very many lines\n", 1, 199_999)]
    assert_rows_equal(
        [[row[name] for name in RESULT_COLUMNS] for row in actual], expected
    )
    assert_extra_columns_preserved(actual)


def test_empty_input_returns_no_rows(spark):
    assert_rows_equal(drop_duplicate_lines(documents(spark, [])), [])
