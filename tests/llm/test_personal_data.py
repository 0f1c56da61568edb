"""Test PII detection against reference regular expressions. All test data is synthetic."""

import hashlib
import random
import re

import pytest
from pyspark.sql.functions import lit

from fitloom.llm import queries
from fitloom.llm.personal_data import BASE_RECOGNISERS, redact, with_pii_spans
from tests.llm.made_up_texts import assert_extra_columns_preserved, documents
from tests.support import (
    assert_rows_equal,
    get_physical_plan,
    get_sample_dir,
    read_table_rows,
)


def extract_digits(value):
    return [int(digit) for digit in re.findall("[0-9]", value)]


def is_card(value):
    digits = extract_digits(value)[::-1]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 14 <= len(digits) <= 19 and luhn_sum % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 10 <= len(extract_digits(value)) <= 15,
    ),
}


def plain_spans(text):
    matches = [
        (match.start(), rank, kind, match.end())
        for rank, (kind, (pattern, is_valid)) in enumerate(REFERENCE_RULES.items())
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(matches)]


def collect_pii_spans(spark, texts, **options):
    df = documents(spark, list(enumerate(texts))).withColumn("personal_data", lit(0))
    rows = with_pii_spans(df, **options).collect()
    assert_extra_columns_preserved(rows)
    return [row.personal_data for row in sorted(rows, key=lambda row: row.doc_id)]


def test_base_spans_match_reference_regexes(spark):
    rng = random.Random(0)
    parts = [*"@@..--++  ()_a7\n🙂٣", "1.2", "256", "0000000000009", "10.0.0.1"]
    parts += ["b@c.de", "555 0100"]
    parts += [
        "4111111111111111",
        "4111 1111-1111 1111",
        "+1 (202) 555-0100",
        "00000000000000",
    ]
    texts = ["".join(rng.choices(parts, k=rng.randint(1, 14))) for _ in range(2500)]
    texts += [
        None,
        "",
        "a@b.c_d@e.f",
        "1.2.3.4.5.6.7.8",
        "1.2.3.4@5.6.7.8",
        "1.2.3.4@5.6.7.8",
    ]
    actual = collect_pii_spans(spark, texts, recognisers=BASE_RECOGNISERS)
    assert [[span[:3] for span in spans] for spans in actual] == list(
        map(plain_spans, texts)
    )


def test_handles_very_long_tokens_and_many_spans(spark):
    long_texts = [
        "a" * 300_000 + "@",
        "7" * 300_000,
        "1 " * 150_000,
        "x@y" + ".z" * 100_000,
    ]
    *no_spans, email_spans, many_spans = collect_pii_spans(
        spark, [*long_texts, "é a@b.cd" * 5000]
    )
    assert not any(no_spans) and [span[:3] for span in email_spans] == [
        ("email", 0, 200_003)
    ]
    assert [span[1:3] for span in many_spans] == [
        (8 * i + 2, 8 * i + 8) for i in range(5000)
    ]


def test_checksums_validate_matches_and_context_adjusts_scores(spark):
    padding = " filler" * 10
    expected = {
        "10.1.2.3": [("ip", 0.75)],
        "Host 10.1.2.3": [("ip", 1.0)],
        "version 10.1.2.3": [("ip", 0.55)],
        f"version{padding} 10.1.2.3 hostile": [("ip", 0.75)],
        "GB82 WEST 1234 5698 7654 32": [("iban", 0.85)],
        "GB83 WEST 1234 5698 7654 32": [],
        "BE68 5390 0754 7034 EUR 100": [("iban", 0.85)],
        "IBAN ES9121000418450200051332 BIC": [("iban", 1.0)],
        "BE68 5390 0754 7034 GB82 WEST 1234 5698 7654 32": [("iban", 0.85)] * 2,
        "BE68 5390 0754 7034X": [],
        "123-45-6789": [],
        "SSN: 123-45-6789": [("ssn", 0.75)],
        "SSN: 666-45-6789": [],
        "call (202) 555-0100": [("local_phone", 0.65)],
        "call +1 (202) 555-0100": [("phone", 1.0)],
        "born 1990-02-28, not 1990-02-30": [("birth_date", 0.55)],
        "published 1990-02-28": [],
    }
    for text, spans in zip(expected, collect_pii_spans(spark, list(expected))):
        assert [(span.kind, pytest.approx(span.score)) for span in spans] == expected[
            text
        ], text


def test_redact_replaces_only_pii_spans(spark):
    expected = {
        None: None,
        "": "",
        "version 999.1.2.3": "version 999.1.2.3",
        "a@b.cd": "<EMAIL>",
        "🙂 a@b.cd,\n10.0.0.1+1 202 555 0100 é": "🙂 <EMAIL>,\n<IP><PHONE> é",
        "(1.2.3.4@5.6.7.8.example)": "(<EMAIL>)",
        "+1 202 555 0100@b.cd!": "<PHONE>!",
        "é a@b.cd" * 5000: "é <EMAIL>" * 5000,
    }
    rows = [*enumerate(expected), (3, "a@b.cd"), (None, "a@b.cd")]
    redacted = redact(with_pii_spans(documents(spark, rows))).collect()
    assert_rows_equal(
        [row[:2] for row in redacted],
        [(doc_id, expected[text]) for doc_id, text in rows],
    )
    assert_extra_columns_preserved(redacted)


def test_empty_input_returns_no_rows(spark):
    assert_rows_equal(with_pii_spans(documents(spark, [])), [])
    assert_rows_equal(redact(with_pii_spans(documents(spark, []))), [])


def test_query_hashes_base_spans_without_python_udf_or_shuffle(spark):
    data_dir, expected = get_sample_dir("sf0.01"), []
    for row in read_table_rows(data_dir, "documents"):
        spans = plain_spans(row["text"])
        counts = [sum(span[0] == kind for span in spans) for kind in REFERENCE_RULES]
        serialised = ",".join(":".join(map(str, span)) for span in spans)
        expected.append(
            (row["doc_id"], *counts, hashlib.sha256(serialised.encode()).hexdigest())
        )
    result_df = queries.personal_data_spans(spark, data_dir)
    assert not re.search("Python|Arrow|Exchange", get_physical_plan(result_df))
    assert_rows_equal(result_df.drop("spans", "scores"), expected)
