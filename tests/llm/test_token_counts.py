"""Test token counts against tokenizing each text unsplit. All test texts are synthetic."""

import json
import os
import random
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql.functions import lit
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from fitloom.llm import queries
from fitloom.llm.batches import balanced_batches
from fitloom.llm.token_counts import TokenCounter, split_before, with_token_counts
from tests.llm.made_up_texts import (
    assert_extra_columns_preserved,
    documents,
    generate_text,
)
from tests.support import (
    assert_rows_equal,
    get_physical_plan,
    get_sample_dir,
    read_table_rows,
)


def tokenizer_path(name):
    return f"{os.environ['TOKENIZER_DIR']}/{name}"


def reference_token_counts(name, texts):
    if name.endswith(".model"):
        return list(
            map(
                len,
                SentencePieceProcessor(model_file=tokenizer_path(name)).encode(texts),
            )
        )
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    return [len(tokenizer.encode(text, add_special_tokens=False)) for text in texts]


@pytest.mark.parametrize(
    "name", ["word_bpe_49k.json", "byte_bpe_50k.json", "piece_bpe_32k.model"]
)
def test_splitting_preserves_token_counts(name):
    rng = random.Random(0)
    parts = [
        *"      \t\n\r\x00\x1f\x85\xa0\u2003\u3000\u0301▁'.!7Σİß中🙂é",
        "the",
        "s",
        "ll",
        "12",
    ]
    parts += ["<|endoftext|>", "<|startoftext|>", "</s>", "<|end", "oftext|>"]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 12))) for _ in range(4000)]
    counter = TokenCounter(
        Path(tokenizer_path(name)).read_bytes(), name.endswith(".model")
    )
    assert counter.may_cut
    assert counter(pa.array(texts)[3:]).to_pylist() == reference_token_counts(
        name, texts[3:]
    )
    assert counter(pa.array(["", ""])).to_pylist() == [0, 0]


def test_prepend_normalizer_disables_splitting():
    config = json.loads(Path(tokenizer_path("byte_bpe_50k.json")).read_text())
    config = json.dumps(config | {"normalizer": {"type": "Prepend", "prepend": "#"}})
    counter = TokenCounter(config.encode(), is_sentencepiece=False)
    assert not counter.may_cut
    assert counter(pa.array(["one two three"])).to_pylist() == [4]


def test_long_text_without_spaces_splits_on_line_breaks_and_tabs():
    counter = TokenCounter(
        Path(tokenizer_path(queries.TOKENIZER_FILE)).read_bytes(), False
    )
    line = "中文。\t12,5\r\n"
    texts = pa.array([line * 100_000])
    assert max(map(len, split_before(texts, counter.separators)[0].to_pylist())) < len(
        line
    )
    (tokens_per_line,) = reference_token_counts(queries.TOKENIZER_FILE, [line])
    assert counter(texts).to_pylist() == [100_000 * tokens_per_line]


def test_token_ending_in_line_break_restricts_separators_to_spaces():
    config = json.loads(Path(tokenizer_path("byte_bpe_50k.json")).read_text())
    config["model"]["vocab"][".Ċ"] = 50_257
    assert TokenCounter(json.dumps(config).encode(), False).separators == " "


def test_batches_are_balanced_by_bytes():
    texts = ["x" * 1000] * 10 + ["y"] * 5000
    batches = [batch.to_pylist() for batch in balanced_batches(pa.array(texts), 4000)]
    assert sum(batches, []) == texts
    assert max(len(" ".join(batch)) for batch in batches) <= 4000 + 1000


def test_handles_edge_case_rows(spark):
    passage = generate_text(random.Random(1), 1000) + " "
    rows = [
        (1, None),
        (2, ""),
        (3, "twice"),
        (3, "twice"),
        (None, "x" * 3000),
        (4, passage * 900),
    ]
    df = documents(spark, rows).withColumn("n_tokens", lit("replaced"))
    actual = (
        with_token_counts(df, tokenizer_path(queries.TOKENIZER_FILE))
        .drop("text")
        .collect()
    )
    n_word_tokens, n_long_word_tokens, n_passage_tokens = reference_token_counts(
        queries.TOKENIZER_FILE, ["twice", "x" * 3000, passage]
    )
    expected = [
        (1, 0),
        (2, 0),
        (3, n_word_tokens),
        (3, n_word_tokens),
        (None, n_long_word_tokens),
        (4, 900 * n_passage_tokens),
    ]
    assert_rows_equal([(row.doc_id, row.n_tokens) for row in actual], expected)
    assert_extra_columns_preserved(actual)
    assert_rows_equal(
        with_token_counts(documents(spark, []), tokenizer_path(queries.TOKENIZER_FILE)),
        [],
    )


def test_query_counts_tokens_per_document_without_shuffle(spark):
    rows = read_table_rows(get_sample_dir("sf0.001"), "documents")
    counts = reference_token_counts(
        queries.TOKENIZER_FILE, [row["text"] for row in rows]
    )
    result_df = queries.token_counts(spark, get_sample_dir("sf0.001"))
    assert "Exchange" not in get_physical_plan(result_df)
    assert_rows_equal(
        result_df,
        [
            (row["doc_id"], len(row["text"].encode()), n, n > 2048)
            for row, n in zip(rows, counts)
        ],
    )
