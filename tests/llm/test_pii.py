"""Tests for PII detection and redaction. All addresses and numbers are synthetic."""

import random
import re

import pytest
from pyspark.sql import functions as F

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_runs_in_the_jvm,
    documents,
    random_text,
)
from tests.support import physical_plan
from tillwatch.llm.pii.examples import generate_examples
from tillwatch.llm.pii.model import PiiModel
from tillwatch.llm.pii.spans import format_spans


def digits(value):
    return [int(digit) for digit in re.findall("[0-9]", value)]


def is_card(value):
    luhn_digits = [
        sum(divmod(d * (1 + i % 2), 10)) for i, d in enumerate(digits(value)[::-1])
    ]
    return 13 <= len(luhn_digits) <= 19 and sum(luhn_digits) % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda value: True),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda value: 9 <= len(digits(value)) <= 15),
}
FRAGMENTS = [
    *" .-+@_()\né😀a7",
    "255",
    "256",
    "0001",
    "jo@ex.org",
    "10.0.0.1",
    "4111 1111 1111 1111",
    "+49 30 901820",
    "1234567890123",
    "a.b",
]


@pytest.fixture(scope="module")
def model(spark):
    return PiiModel.fit(generate_examples(spark))


@pytest.fixture(scope="module")
def scan(spark, model):
    return lambda texts: model.scan(documents(spark, [(None, text) for text in texts]))


def test_strict_spans_match_reference_regexes(scan):
    rng = random.Random(5)
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randrange(25))) for _ in range(1_500)]
    spans_df = scan(texts).select(
        format_spans(F.filter("spans", lambda span: span.strict))
    )
    expected = [
        ",".join(
            f"{pii_type}:{match.start()}:{match.end()}"
            for pii_type, (pattern, is_valid) in REFERENCE_RULES.items()
            for match in re.finditer(pattern, text)
            if is_valid(match[0])
        )
        for text in texts
    ]
    assert [row[0] for row in spans_df.collect()] == expected


def test_redacts_obfuscated_and_local_formats(scan):
    expected = {
        "😀 mail jo@ex.org now": "😀 mail [EMAIL] now",
        "ask jane.doe [at] example [dot] org about it": "ask [EMAIL] about it",
        "seen from 203[.]0[.]113[.]9 twice": "seen from [IP] twice",
        "via 2001:db8:85a3::8a2e:370:7334.": "via [IP].",
        "her credit card is 4111-1111-1111-1112, she said": "her credit card is [CARD], she said",
        "please call 2025550173": "please call [PHONE]",
        "we are on (202) 555-0173 all day": "we are on [PHONE] all day",
        "+1 (202) 555-0173 198.51.100.204": "[PHONE] [IP]",
        "+1 202.55.50.173": "[PHONE]",
    }
    assert dict(scan(expected).select("text", "redacted").collect()) == expected


def test_lookalikes_and_clean_text_are_not_redacted(scan):
    non_pii_texts = [
        "your order 2025550173 left today",
        "tracking number 4111111111111112",
        "it began on 2021-03-14 at 12:30:45 and ran 1999-2004",
        "see ISBN 9780306406158",
        'token = "04db1234567890123457eeaa"',
        "std::vector has 1000000 rows, and pi is 3.14159265358979",
        "the code is available at example.com",
        random_text(1, 500),
    ]
    assert [row.redacted for row in scan(non_pii_texts).collect()] == non_pii_texts


def test_precision_and_recall_on_held_out_examples(spark, model):
    holdout_df = generate_examples(spark, 2_000, seed=1).withColumnRenamed(
        "spans", "truth"
    )
    non_strict_df = model.scan(holdout_df).filter(
        "NOT array_contains(spans.strict, true)"
    )
    results = non_strict_df.selectExpr("size(truth) > 0", "size(spans) > 0").collect()
    true_positives = sum(label and prediction for label, prediction in results)
    assert true_positives >= 0.95 * sum(label for label, _ in results)
    assert true_positives >= 0.95 * sum(prediction for _, prediction in results)


def test_scan_handles_edge_case_inputs(scan):
    long_texts = [
        "1 " * 100_000,
        "a." * 100_000 + "@",
        "+" + "1" * 100_000,
        "x@y.z " * 20_000,
    ]
    scanned_df = scan([*EDGE_CASE_TEXTS, *long_texts])
    expected = [*EDGE_CASE_TEXTS, *long_texts[:-1], "[EMAIL] " * 20_000]
    assert [row.redacted for row in scanned_df.collect()] == expected
    assert scan([]).count() == 0


def test_scan_runs_in_jvm_without_shuffle(spark, model):
    scanned_df = model.scan(spark.range(3).selectExpr("string(id) AS text"))
    assert_runs_in_the_jvm(scanned_df)
    assert "Exchange" not in physical_plan(scanned_df)


def test_fit_rejects_single_class_labels(spark):
    with pytest.raises(ValueError, match="both personal and harmless"):
        PiiModel.fit(generate_examples(spark, 50), max_examples=1)
