"""Tests for PII detection and redaction. All addresses, numbers and credentials are synthetic."""

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql.functions import lit

from tallymill.llm import queries
from tallymill.llm.boosting import (
    fit_boosted_trees,
    calibrate,
    build_margin_sql,
    predict_margins,
)
from tallymill.llm.learning import sigmoid
from tallymill.llm.pii import (
    PiiDetector,
    train_detector,
    with_personal_data,
    with_redacted_text,
)
from tallymill.llm.pii_examples import generate_synthetic_examples
from tests.comparing import assert_rows
from tests.llm.corpora import collect_by_text, make_numbered_documents


def _digits(text: str) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", text)]


def _is_valid_card_number(text: str) -> bool:
    luhn_terms = [
        sum(divmod(digit << position % 2, 10))
        for position, digit in enumerate(reversed(_digits(text)))
    ]
    return 16 <= len(luhn_terms) <= 19 and sum(luhn_terms) % 10 == 0


RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda text: max(map(int, text.split("."))) <= 255),
    "card": (r"[0-9]([ -]?[0-9])+", _is_valid_card_number),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda text: 8 <= len(_digits(text)) <= 15),
}


def _find_validated_matches(text: str) -> list[tuple]:
    candidates = [
        (kind, match)
        for kind, (pattern, _) in RULES.items()
        for match in re.finditer(pattern, text)
    ]
    return [
        (kind, *match.span()) for kind, match in candidates if RULES[kind][1](match[0])
    ]


@pytest.fixture(scope="module")
def detector(spark) -> PiiDetector:
    return train_detector(generate_synthetic_examples(spark))


def test_validated_spans_match_reference_regexes_on_dense_random_text(spark, detector):
    rng = random.Random(0)
    fragments = [
        *"@.-+ ()_é\U0001f33f\n",
        "a",
        "x.y",
        "a@b.c",
        "1.2",
        "255",
        "256",
        "0007",
        "+49 30",
        "4111 1111 ",
    ]
    fragments += ["4111111111111111", "11111111", ".3.4", "x" * 1000]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(1000)]
    rows = with_personal_data(make_numbered_documents(spark, texts), detector).collect()
    assert {
        kind for text in texts for kind, *_ in _find_validated_matches(text)
    } == set(RULES)
    for row in rows:
        assert sorted(span[:3] for span in row.spans if span.is_proven) == sorted(
            _find_validated_matches(row.text)
        )


def test_classifies_unvalidated_spans_by_format_and_context(spark, detector):
    expected = {
        "Reach jane.roe [at] example [dot] org today.": "Reach [EMAIL] today.",
        "\U0001f33f Please call (415) 555-0134.": "\U0001f33f Please call [PHONE].",
        "My phone is 4155550134, thanks": "My phone is [PHONE], thanks",
        "SSN 000-12-3456 and IBAN DE00 1234 5678 9012 3456 78.": "SSN [NATIONAL_ID] and IBAN [IBAN].",
        "It was 3782 822463 10005 or so": "It was [CARD] or so",
        "host 2001:db8:85a3:0:0:8a2e:370:7334 is down": "host [IP] is down",
        'set token = "0f9e8d7c6b5a49382716a5b4c3d2e1f0" now': 'set token = "[SECRET]" now',
        "a@b.co and 10.0.0.1+1 202 555 0100!": "[EMAIL] and [IP][PHONE]!",
        "to 4111111111111111@example.com now": "to [EMAIL] now",
    }
    non_pii_texts = [
        "Your order 4155550134 has shipped.",
        "The tracking number 1234567812345678 is new.",
        "See commit 0f9e8d7c6b5a49382716a5b4c3d2e1f0 of 2021-03-04 at 12:30:45.",
        "Have a look at example.com for version 10.0.19041.1234.",
        "It cost 2 500 000 € in 1999-2004, says ISBN 978-3-161-48410-0.",
        "INTERNATIONALIZATION!! Note: everything",
    ]
    redacted_df = with_redacted_text(
        make_numbered_documents(spark, [*expected, *non_pii_texts]), detector
    )
    assert [row.text for row in sorted(redacted_df.collect())] == [
        *expected.values(),
        *non_pii_texts,
    ]


def test_recall_and_precision_on_held_out_examples(spark, detector):
    rows = with_personal_data(
        generate_synthetic_examples(spark, 8000).offset(6000), detector, "found"
    ).collect()
    expected = {(row.text, *span) for row in rows for span in row.spans}
    detected = {(row.text, *span[:3]) for row in rows for span in row.found}
    model_detected = {
        (row.text, *span[:3])
        for row in rows
        for span in row.found
        if not span.is_proven
    }
    assert len(expected & detected) >= 0.95 * len(expected) and len(
        expected & model_detected
    ) >= 0.97 * len(model_detected)


def test_sql_margins_match_numpy_and_calibration_recovers_coefficients(spark):
    rng = np.random.default_rng(0)
    features = rng.integers(10, size=(300, 2))
    targets = (features[:, 0] > 4) != (features[:, 1] > 6)
    trees = fit_boosted_trees(features, targets, trees=10, depth=2)
    assert ((predict_margins(trees, features) > 0) == targets).all()
    grid_df = spark.range(100).selectExpr("id DIV 10 AS a", "id % 10 AS b")
    rows = np.array(
        grid_df.selectExpr("*", build_margin_sql(trees, ["a", "b"])).collect()
    )
    assert rows[:, 2] == pytest.approx(predict_margins(trees, rows[:, :2]))

    margins = rng.normal(size=20_000)
    assert calibrate(
        margins, rng.random(20_000) < sigmoid(2 * margins - 1)
    ) == pytest.approx((2, -1), abs=0.1)


def test_detects_validated_spans_in_sample_corpus_with_single_scan(
    spark, sample_dir, sample_texts, capsys
):
    result_df = queries.personal_data_spans(spark, sample_dir)
    result_df.explain()
    plan = capsys.readouterr().out
    assert plan.count("FileScan") == 1 and not re.search("Exchange|Python|Arrow", plan)
    for row in result_df.collect():
        expected_spans = [
            ":".join(map(str, span))
            for span in _find_validated_matches(sample_texts[row.doc_id])
        ]
        assert row[1:5] == tuple(
            sum(span.startswith(kind) for span in expected_spans) for kind in RULES
        )
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(expected_spans).encode()).hexdigest()
        )
        assert [
            span for span in row.spans.split(",") if span in expected_spans
        ] == expected_spans
        assert re.search("[0-9]", sample_texts[row.doc_id]) or not row.spans


def test_handles_long_runs_and_thousands_of_spans_per_document(spark, detector):
    runs = ["7" * 100_000, "1 " * 50_000, "a." * 50_000 + "@", "x" * 100_000 + " 1"]
    docs = make_numbered_documents(
        spark, [*runs, "a@" + "b." * 20_000, "\U0001f33f a@b.c " * 5000]
    )
    expected = [*runs, "[EMAIL].", "\U0001f33f [EMAIL] " * 5000]
    assert_rows(with_redacted_text(docs, detector), enumerate(expected))


def test_edge_case_rows(odd_docs, detector):
    assert not any(
        collect_by_text(with_personal_data(odd_docs, detector), "spans").values()
    )
    docs_with_spans = odd_docs.withColumn("spans", lit("mine"))
    assert set(
        collect_by_text(with_redacted_text(docs_with_spans, detector), "spans").values()
    ) == {"mine"}


def test_detector_trained_on_empty_input_finds_only_validated_spans(spark, no_docs):
    rules_only_detector = train_detector(generate_synthetic_examples(spark, 0))
    docs = make_numbered_documents(spark, ["call (415) 555-0134 or a@b.c"])
    assert_rows(
        with_redacted_text(docs, rules_only_detector),
        [(0, "call (415) 555-0134 or [EMAIL]")],
    )
    assert_rows(with_personal_data(no_docs, rules_only_detector), [])
