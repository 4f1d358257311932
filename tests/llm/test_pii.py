"""Test rule-based PII spans against reference regexes, and the model on unseen sentences. All PII is synthetic."""

import hashlib
import re
from random import Random

import numpy as np
import pytest

from tests.llm.support import (
    to_multiset,
    documents,
    generate_random_texts,
    create_test_df,
    with_edge_case_rows,
)
from tests.support import get_executed_plan
from tillroll.llm import boosting, pii, queries
from tillroll.llm.pii_examples import generate_synthetic_examples

KINDS = ("email", "ip", "card", "phone")


def passes_luhn(digits):
    return (
        sum(
            sum(divmod(int(digit) * (pos % 2 + 1), 10))
            for pos, digit in enumerate(reversed(digits))
        )
        % 10
        == 0
    )


def reference_base_spans(text):
    rules = [
        (
            r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
            lambda value, digits: True,
        ),
        (
            r"[0-9]+(\.[0-9]+){3}",
            lambda value, digits: max(map(int, value.split("."))) <= 255,
        ),
        (
            r"[0-9]([ -]?[0-9])+",
            lambda value, digits: 14 <= len(digits) <= 19 and passes_luhn(digits),
        ),
        (r"\+[0-9][ ().0-9-]+[0-9]", lambda value, digits: 10 <= len(digits) <= 15),
    ]
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in zip(KINDS, rules)
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0], re.sub("[^0-9]", "", match[0]))
    ]
    return sorted(spans, key=lambda span: span[1])


def test_base_spans_match_reference_regexes_on_edge_case_rows(spark, span_model):
    fragments = [
        *"_@.- \n",
        "a@b.c",
        "+1",
        "(555)",
        "0255",
        "256",
        "1.2.3",
        "4111111111111111",
        "123",
        "é😀",
    ]
    rows = with_edge_case_rows(generate_random_texts(Random(6), fragments, 400, 14))
    detections = pii.detect_pii(documents(spark, rows), span_model).collect()
    expected = [(doc_id, reference_base_spans(text)) for doc_id, text in rows]
    assert {span[0] for _, spans in expected for span in spans} == set(KINDS)
    assert to_multiset(
        (row.doc_id, [span[:3] for span in row.spans if span.base])
        for row in detections
    ) == to_multiset(expected)


def test_model_redacts_additional_pii_using_context_and_format(spark, span_model):
    expected_redactions = {
        "Please call 030 5550199 today.": "Please call [PHONE] today.",
        "Reach the desk at (415) 555-0132.": "Reach the desk at [PHONE].",
        "Send it to pat.lee [at] example [dot] org now": "Send it to [EMAIL] now",
        "😀 jörg@example.de wrote": "😀 [EMAIL] wrote",
        "Their SSN is 078-05-1120, they said": "Their SSN is [SSN], they said",
        "Pay into DE89 3704 0044 0532 0130 00 soon": "Pay into [IBAN] soon",
        "Sam was born on 14.03.1985 in Kiel": "Sam was born on [BIRTHDATE] in Kiel",
        "from 2001:db8::8a2e:370:7334 came": "from [IP] came",
        "my card: 4111111111111112 (mistyped)": "my card: [CARD] (mistyped)",
        "so +1 (269) 555-0196 4111111111111111 ok": "so [PHONE] [CARD] ok",
        "so +1 (608) 555-0180 192.0.2.161 ok": "so [PHONE] [IP] ok",
        "a@example.org, " * 3000: "[EMAIL], " * 3000,
    }
    clean_texts = [
        "Order 0305550199 has shipped.",
        "It was published on 14.03.1985 in Kiel",
        "Version 2.0 took 1234567 ms in 1998-2004 at 12:30:45, pi is 3.14159265",
        "Use parser@next and left-pad@latest, ISBN 978-3-16-148410-0",
        "The digest 04dbebab9185687123345d33eeaaf9ac and the sum $12345678",
        "x" * 200_000 + "@" + " " + "7" * 200_000 + " 1" * 2000,
        "",
        None,
    ]
    docs = documents(spark, enumerate([*expected_redactions, *clean_texts]))
    redacted_df = pii.redact(docs, span_model)
    assert redacted_df.columns == docs.columns
    assert [row.text for row in sorted(redacted_df.collect())] == [
        *expected_redactions.values(),
        *clean_texts,
    ]


def test_precision_and_recall_on_held_out_examples(spark, span_model):
    held_out = (
        generate_synthetic_examples(spark, pii.MAX_EXAMPLES + 1500)
        .offset(pii.MAX_EXAMPLES)
        .collect()
    )
    detections = pii.detect_pii(
        documents(spark, enumerate(row.text for row in held_out)), span_model
    ).collect()
    predicted_spans = [
        (row.doc_id, *span[:4]) for row in detections for span in row.spans
    ]
    true_spans = {
        (doc_id, *span) for doc_id, row in enumerate(held_out) for span in row.spans
    }
    model_spans = {span[:4] for span in predicted_spans if not span[4]}
    assert (
        len(model_spans) > 300
        and len(model_spans & true_spans) / len(model_spans) > 0.97
    )
    assert (
        len(true_spans & {span[:4] for span in predicted_spans}) / len(true_spans)
        > 0.97
    )


def test_detection_plan_has_no_shuffle_or_python_udf(
    spark, sample_documents, span_model
):
    detections_df = pii.detect_pii(sample_documents.where("doc_id < 0"), span_model)
    assert not re.search(
        "Python|Arrow|Pandas|Exchange|RDD", get_executed_plan(detections_df)
    )
    assert detections_df.collect() == []


def test_sample_report_matches_reference_spans(
    spark, sample_dir, sample_texts, span_model, monkeypatch
):
    monkeypatch.setattr(pii, "default_model", lambda spark: span_model)
    report = queries.personal_data(spark, sample_dir).collect()
    assert len(report) == len(sample_texts)
    for row in report:
        spans = reference_base_spans(sample_texts[row.doc_id])
        serialised_spans = [":".join(map(str, span)) for span in spans]
        assert row[1:5] == tuple(
            sum(span[0] == kind for span in spans) for kind in KINDS
        )
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialised_spans).encode()).hexdigest()
        )
        assert set(serialised_spans) <= set(row.spans.split(","))


def test_boosted_trees_are_calibrated_and_sql_margins_match(spark):
    rng = np.random.default_rng(0)
    features = rng.integers(0, 6, (9000, 3))
    probabilities = np.where((features[:, 0] > 1) ^ (features[:, 1] > 3), 0.9, 0.2)
    labels = rng.random(len(features)) < probabilities
    trees = boosting.fit_trees(features[:6000], labels[:6000])
    margins = boosting.predict_margins(trees, features[6000:])
    slope, intercept = boosting.calibrate(margins, labels[6000:])
    assert (
        np.abs(
            boosting.sigmoid(slope * margins + intercept) - probabilities[6000:]
        ).mean()
        < 0.05
    )

    features_df = create_test_df(
        spark, "a int, b int, c int", features[6000:6050].tolist()
    )
    sql_margins = [
        margin
        for (margin,) in features_df.selectExpr(
            boosting.build_margin_sql(trees, "abc")
        ).collect()
    ]
    assert sql_margins == pytest.approx(margins[:50])
