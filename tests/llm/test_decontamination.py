"""Test benchmark leak detection against brute-force passage alignment on synthetic data."""

import random
import re

import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from fitloom.llm import decontamination, queries
from fitloom.llm.decontamination import LeakMatchConfig, PassageIndex, with_leaks
from tests.llm.made_up_texts import (
    assert_extra_columns_preserved,
    documents,
    edit_distance,
    apply_random_edits,
    generate_text,
)
from tests.support import (
    assert_rows_equal,
    get_physical_plan,
    get_sample_dir,
    read_table_rows,
)


def brute_force_leaks(text, items, config):
    normalized = re.sub(r"[\W_]+", " ", text.casefold())
    leaks = []
    for item_id, item in items:
        passages = [
            "".join(map(chr, code_points)) for code_points in config.passages(item)
        ]
        distances = [
            edit_distance(passage, normalized, anywhere=True) for passage in passages
        ]
        matches = [
            n
            for n, passage in zip(distances, passages)
            if n <= config.budget(len(passage))
        ]
        if matches:
            leaks.append(
                {"item_id": item_id, "passages": len(matches), "edits": min(matches)}
            )
    return leaks


@pytest.mark.parametrize(
    "matching",
    [LeakMatchConfig(), LeakMatchConfig(40, 0.2, 4), LeakMatchConfig(30, 0.0, 5)],
)
@pytest.mark.parametrize("in_small_pieces", [False, True])
def test_passage_index_matches_brute_force(matching, in_small_pieces, monkeypatch):
    if in_small_pieces:
        for limit, size in (
            ("_SEARCH_BYTES", 900),
            ("_HITS_AT_ONCE", 200),
            ("_BANDS_AT_ONCE", 50),
        ):
            monkeypatch.setattr(decontamination, limit, size)
    rng = random.Random(0)
    items = list(
        enumerate([generate_text(rng, n) for n in (1, 4, 12, 40)] + ["ab " * 20])
    )
    texts = ["", "ab " * 200, items[2][1][:40], items[2][1][40:]]
    for _, item in rng.choices(items, k=60):
        max_edits = int(len(item) * (0.1 + 2.5 * matching.error_rate))
        edited = apply_random_edits(rng, item, rng.randint(0, max_edits))
        texts.append(
            generate_text(rng, rng.randint(0, 9))
            + edited
            + generate_text(rng, rng.randint(0, 9))
        )
    expected = [brute_force_leaks(text, items, matching) for text in texts]
    assert 5 < sum(map(bool, expected)) < len(texts) - 5
    assert PassageIndex(items, matching)(pa.array(texts)).to_pylist() == expected


def test_detects_excerpt_at_every_offset():
    item = generate_text(random.Random(2), 80).casefold()[:300].strip()
    index = PassageIndex([(7, item)], LeakMatchConfig())

    def get_min_edits(length):
        excerpts = [
            item[start : start + length] for start in range(len(item) - length + 1)
        ]
        matches = index(pa.array(excerpts)).to_pylist()
        return {leaks[0]["edits"] if leaks else None for leaks in matches}

    assert [get_min_edits(length) for length in (120, 108, 107)] == [{0}, {12}, {None}]


@pytest.mark.parametrize("max_index_chars", [10_000, 200], ids=["one index", "several"])
def test_handles_edge_case_rows(spark, max_index_chars):
    rng = random.Random(1)
    first = generate_text(rng, 15)
    second = generate_text(rng, 14)
    null_id_text = generate_text(rng, 15)
    items = [
        (1, first),
        (1, first),
        (2, second),
        (3, None),
        (4, ""),
        (5, "ba"),
        (None, null_id_text),
    ]
    benchmark_df = spark.createDataFrame(items, "item_id long, text string")
    reformatted = first.upper().replace(" ", "!\n ")
    rows = [(1, None), (2, ""), (3, f"{second}. {reformatted}"), (4, null_id_text)]
    rows += [
        (5, first),
        (5, first),
        (None, generate_text(rng, 100_000) + second[:30] + "x" + second[30:]),
    ]
    df = documents(spark, rows).withColumn("leaks", lit("replaced"))
    actual = (
        with_leaks(df, benchmark_df, max_index_chars=max_index_chars)
        .drop("text")
        .collect()
    )
    expected = [(1, []), (2, []), (3, [(1, 1, 0), (2, 1, 0)]), (4, [])]
    expected += [(5, [(1, 1, 0)]), (5, [(1, 1, 0)]), (None, [(2, 1, 1)])]
    assert_rows_equal([(row.doc_id, row.leaks) for row in actual], expected)
    assert_extra_columns_preserved(actual)
    assert_rows_equal(with_leaks(df.limit(0), benchmark_df), [])
    assert_rows_equal(
        with_leaks(df, benchmark_df.limit(0)).select("leaks").distinct(), [([],)]
    )


def test_large_benchmark_avoids_collect_and_per_shard_materialization(
    spark, monkeypatch
):
    rng = random.Random(3)
    original_store_table = decontamination.store_table
    store_calls = []
    items = [(item_id, generate_text(rng, 12)) for item_id in range(12)]
    benchmark_df = spark.createDataFrame(items, "item_id long, text string")

    def store_table_spy(df, purpose):
        store_calls.append(purpose)
        return original_store_table(df, purpose)

    with monkeypatch.context() as patch:
        patch.setattr(decontamination, "store_table", store_table_spy)
        patch.setattr(decontamination, "BATCH_BYTES", 100)
        patch.setattr(type(benchmark_df), "toLocalIterator", None)
        result = with_leaks(documents(spark, items), benchmark_df, max_index_chars=240)
    assert len(store_calls) <= 3
    assert_rows_equal(
        result.select("doc_id", "leaks"), [(i, [(i, 1, 0)]) for i, _ in items]
    )


def test_query_finds_all_full_item_leaks_with_few_false_positives(spark):
    data_dir = get_sample_dir("sf0.01")
    result = queries.benchmark_leaks(spark, data_dir)
    items = read_table_rows(data_dir, "benchmark")
    actual = {
        (row.doc_id, item_id) for row in result.collect() for item_id in row.item_ids
    }
    expected = {
        (row["doc_id"], item["item_id"])
        for row in read_table_rows(data_dir, "documents")
        for item in items
        if item["text"] in row["text"] or item["text"].upper() in row["text"]
    }
    assert expected and expected <= actual and len(actual) <= 1.1 * len(expected)
    assert "Exchange" not in get_physical_plan(result)
