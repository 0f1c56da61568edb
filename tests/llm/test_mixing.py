"""Test apportionment and mixing against sequential reference implementations on synthetic data."""

import random
from collections import Counter
from fractions import Fraction

import pytest
from pyspark.sql.functions import col, lit, when

from fitloom.llm import queries
from fitloom.llm.apportionment import sainte_lague
from fitloom.llm.mixing import MixConfig, apply_mix_plan, plan_mix, word_count
from tests.llm.made_up_texts import (
    assert_extra_columns_preserved,
    documents,
    generate_text,
)
from tests.support import assert_rows_equal, get_sample_dir

MIX = MixConfig(scale=1.2, max_repeats=2, block_tokens=8, shard_tokens=400)
WEIGHTS = {"hot": 1.0, "small": 5.0, None: 0.5, "unwanted": 0.0, "wordless": 2.0}


def reference_apportionment(votes, n_seats):
    seats = [0] * len(votes)
    for _ in range(n_seats if any(votes) else 0):
        quotients = [
            Fraction(n_votes) / (2 * n_won + 1) for n_votes, n_won in zip(votes, seats)
        ]
        seats[quotients.index(max(quotients))] += 1
    return seats


def reference_targets(sizes, weights, scale):
    targets, remaining = dict.fromkeys(sizes, 0.0), scale * sum(sizes.values())
    active = {source for source in sizes if weights.get(source)}
    while active:
        per_weight = remaining / sum(weights[source] for source in active)
        capped = {
            source
            for source in active
            if weights[source] * per_weight > 2 * sizes[source]
        }
        if not capped:
            return targets | {source: weights[source] * per_weight for source in active}
        targets |= {source: 2.0 * sizes[source] for source in capped}
        remaining, active = (
            remaining - sum(targets[source] for source in capped),
            active - capped,
        )
    return targets


def test_sainte_lague_allocates_seats_by_highest_quotient(spark, as_if_large):
    rng = random.Random(0)
    contests = [
        ([53, 24, 23], 7),
        ([5, 5, 5], 4),
        ([0, 0], 3),
        ([1000, *[1] * 30], 400),
        ([4], 0),
    ]
    for _ in range(40):
        contests.append(
            (rng.choices(range(60), k=rng.randint(1, 9)), rng.randint(0, 90))
        )
    rows = [
        (contest_id, party_id, n_votes, sum(votes), n_seats, len(votes))
        for contest_id, (votes, n_seats) in enumerate(contests)
        for party_id, n_votes in enumerate(votes)
    ]
    columns = ["contest", "party", "votes", "all_votes", "all_seats", "n_parties"]
    seats_df = sainte_lague(spark.createDataFrame(rows, columns), "party", ["contest"])
    assert reference_apportionment(*contests[0]) == [3, 2, 2]
    assert [row.seats for row in sorted(seats_df.collect())] == [
        seats for contest in contests for seats in reference_apportionment(*contest)
    ]


@pytest.fixture(scope="module")
def corpus(spark):
    rng = random.Random(1)
    rows = [(i, generate_text(rng, rng.randint(1, 60))) for i in range(200)]
    rows += [
        (0, rows[0][1]),
        (None, "no id"),
        (200, generate_text(rng, 5000)),
        (-1, None),
        (-2, " \n"),
    ]
    doc_id = col("doc_id")
    source = lit(["hot", "hot", "hot", None, "unwanted", "hot", "unlisted", "hot"])[
        doc_id % 8
    ]
    source = (
        when(doc_id < 0, "wordless")
        .when(doc_id.between(1, 9), "small")
        .otherwise(source)
    )
    columns = {"source": source, "size": word_count("text"), "taken": lit("replaced")}
    return documents(spark, rows).withColumns(columns).checkpoint()


@pytest.fixture(scope="module")
def weights(spark):
    return spark.createDataFrame(
        [*WEIGHTS.items(), ("hot", None)], "source string, weight double"
    )


@pytest.fixture(scope="module")
def plan(corpus, weights):
    return plan_mix(corpus, weights, MIX).checkpoint()


def test_allocates_blocks_by_capped_source_target(corpus, plan):
    rows = plan.collect()
    sizes = Counter()
    allocated = Counter()
    for row in rows:
        sizes[row.source] += row.size
        allocated[row.source] += row.taken
    targets = reference_targets(sizes, WEIGHTS, MIX.scale)
    assert len(rows) == corpus.count() and targets["small"] == 2 * sizes["small"]
    assert all(0 <= row.taken <= 2 * row.size for row in rows)
    assert all(row.source_size == sizes[row.source] for row in rows)
    assert {row.source: row.target for row in rows} == pytest.approx(targets)

    blocks = reference_apportionment(
        list(targets.values()), round(sum(targets.values()) / MIX.block_tokens)
    )
    for source, n_blocks in zip(targets, blocks):
        if targets[source] < 2 * sizes[source]:
            assert allocated[source] == n_blocks * MIX.block_tokens
        assert allocated[source] == pytest.approx(targets[source], rel=0.02)
    assert_extra_columns_preserved(rows)


def test_mix_matches_planned_word_spans(plan):
    expected = [
        (row.doc_id, row.text.split()[span.start : span.end])
        for row in plan.collect()
        for span in row.pieces
    ]
    actual = apply_mix_plan(plan).collect()
    assert_rows_equal([(row.doc_id, row.text.split()) for row in actual], expected)
    assert all(row.size == len(row.text.split()) for row in actual)
    assert_extra_columns_preserved(actual)


def test_plan_is_deterministic_regardless_of_partitioning(
    corpus, weights, plan, as_if_large
):
    assert_rows_equal(plan_mix(corpus.repartition(7), weights, MIX), plan)


def test_null_ids_do_not_cause_shard_skew(spark):
    df = spark.range(4000).selectExpr(
        "bigint(null) AS doc_id", "id AS size", "8 AS n_shards"
    )
    assert max(row["count"] for row in df.groupBy(MIX.shard()).count().collect()) < 700


def test_empty_input_returns_no_rows(corpus, weights):
    assert_rows_equal(apply_mix_plan(plan_mix(corpus.limit(0), weights, MIX)), [])


def test_source_weights_cycle_in_code_point_order(spark):
    df = spark.createDataFrame(
        [(None,), ("é",), ("b",), ("B",), ("b",), ("",)], ["source"]
    )
    assert_rows_equal(
        queries.source_weights(df), [("", 3), ("B", 1), ("b", 2), ("é", 3), (None, 1)]
    )


def test_query_allocates_within_one_block_of_each_target(spark):
    mix_pdf = queries.source_mix(spark, get_sample_dir("sf0.01")).toPandas()
    totals_pdf = mix_pdf.groupby("source").agg({"taken": "sum", "target": "first"})
    assert totals_pdf.target.sum() == pytest.approx(1.5 * mix_pdf["size"].sum())
    assert (
        totals_pdf.taken - totals_pdf.target
    ).abs().max() <= queries.TRAINING_MIX.block_tokens
