"""Tests for secret detection rules, the character CNN and its calibration. All keys and passwords here are fake."""

import random
import string
from dataclasses import replace

import numpy as np
import pytest

from refinery.llm.char_cnn import CharCnn, sigmoid
from refinery.llm.secret_examples import generate_synthetic_findings
from refinery.llm.secret_rules import find_rule_spans
from refinery.llm.secret_scan import (
    label_by_rules,
    platt_scaling,
    threshold_at_recall,
    scan_secrets,
    train_secret_model,
)
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    documents,
    generate_random_text,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal

FINDINGS_SCHEMA = "before string, value string, after string, is_secret boolean"
FAKE_SECRET_KEY = "".join(
    random.Random(17).choices(string.ascii_letters + string.digits, k=36)
)


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(18)
    texts = [
        f'{generate_random_text(rng, 9)} token = "{rng.randbytes(20).hex()}" {generate_random_text(rng, 9)} 10.0.0.{i}'
        for i in range(200)
    ]
    return train_secret_model(label_by_rules(documents(spark, enumerate(texts))))


@pytest.mark.parametrize(
    "text, expected",
    [
        ('😀 API_key\' : "abc.12" x', [("assign", 2, 20)]),
        ("token=short secret:token=abcdef", [("assign", 12, 31)]),
        ("token=token: abcdefgh", []),
        ("toKen=abcdefgh password\t=abcdefgh", []),
        (f"AKIA{'X' * 15} xAKIA{'X' * 16}", [("access", 21, 41)]),
        (f"{'a' * 23} {'A' * 30} g{'b' * 24}", [("hex", 56, 80)]),
        (f"passwd={'0' * 24}", [("assign", 0, 31), ("hex", 7, 31)]),
    ],
)
def test_rules_match_expected_spans(text, expected):
    assert [span[:3] for span in find_rule_spans(text)] == expected


def test_rules_label_candidates_and_leave_unknown_random_strings_unlabeled(spark):
    docs = documents(
        spark,
        [
            (
                1,
                f"ordinary words, secret=hunter2024 on 2024-01-31 and {FAKE_SECRET_KEY}",
            ),
            (2, None),
        ],
    )
    expected = [("hunter2024", True), ("2024-01-31", False), (FAKE_SECRET_KEY, None)]
    assert_rows_equal(label_by_rules(docs).select("value", "is_secret"), expected)


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(19)
    network = CharCnn(
        *(weights.astype(float) for weights in vars(CharCnn.initial(rng)).values())
    )
    findings = [("key: ", "aaaaaaaa9Z", ""), ("", "10.0.0.1", " é")]
    labels = np.array([True, False])
    for (name, weights), gradient in zip(
        vars(network).items(), network.gradients(findings, labels), strict=True
    ):
        step = 1e-6 * rng.normal(size=weights.shape)
        logits_plus, logits_minus = (
            replace(network, **{name: weights + sign * step}).logits(findings)
            for sign in (1, -1)
        )
        loss_delta = np.mean(
            np.logaddexp(0, logits_plus)
            - np.logaddexp(0, logits_minus)
            - labels * (logits_plus - logits_minus)
        )
        assert loss_delta / 2 == pytest.approx((gradient * step).sum(), rel=1e-4)


def test_platt_scaling_recovers_coefficients_and_threshold_meets_recall():
    logits = np.linspace(-10, 10, 41)
    positive_rates = sigmoid(0.5 * logits - 1)
    histogram = (
        np.tile(logits, 2),
        np.repeat([1.0, 0.0], 41),
        1e6 * np.concatenate([positive_rates, 1 - positive_rates]),
    )
    assert platt_scaling(*histogram) == pytest.approx((0.5, -1), abs=1e-3)
    histogram = (
        np.array([3.0, 1.0, 0.0, -2.0]),
        np.array([1, 1, 0, 1]),
        np.array([90, 9, 500, 1]),
    )
    assert [threshold_at_recall(*histogram, recall) for recall in (0.9, 0.95, 1)] == [
        3,
        1,
        -2,
    ]


def test_model_generalizes_to_unseen_findings(model):
    findings, labels = zip(*generate_synthetic_findings(2000, [], seed=99), strict=True)
    flagged = (
        sigmoid(model.slope * model.network.logits(findings) + model.intercept)
        >= model.threshold
    )
    assert (
        flagged[np.array(labels)].mean() >= 0.98
        and flagged[~np.array(labels)].mean() <= 0.02
    )


def test_model_learns_context_from_custom_labels(spark):
    rng = random.Random(20)
    rows = [
        (prefix, str(rng.getrandbits(40)), None, prefix == "pin ")
        for prefix in ["pin ", "order "] * 400
    ]
    model = train_secret_model(
        spark.createDataFrame([*rows, (None, None, None, True)], FINDINGS_SCHEMA),
        made_up=400,
    )
    assert [
        len(spans) for spans in model.spans(["pin 314159265358", "order 314159265358"])
    ] == [1, 0]


def test_handles_edge_case_rows(spark, model):
    benign_text = "Call getUserAccount on 2024-01-31 at 192.168.10.20, see /static/index/page.html"
    blob = "".join(
        random.Random(21).choices(string.ascii_letters + string.digits, k=200_000)
    )
    rows = [
        (1, None),
        (2, ""),
        (3, benign_text),
        (None, f"Bearer {FAKE_SECRET_KEY}"),
        (None, f"Bearer {FAKE_SECRET_KEY}"),
        (4, "token=letters"),
    ]
    rows += [(5, f"{'word ' * 300_000}{FAKE_SECRET_KEY} {'f' * 24}"), (6, blob)]
    scanned_df = scan_secrets(
        with_conflicting_columns(documents(spark, rows), "secrets"), model
    )
    assert_extra_columns_preserved(scanned_df)
    expected = [
        (1, []),
        (2, []),
        (3, []),
        *[(None, [("model", 7, 43)])] * 2,
        (4, [("assign", 0, 13)]),
    ]
    expected += [
        (5, [("model", 1_500_000, 1_500_036), ("hex", 1_500_037, 1_500_061)]),
        (6, [("model", 0, 200_000)]),
    ]
    assert_rows_equal(
        scanned_df.selectExpr(
            "doc_id", "transform(secrets, span -> (span.kind, span.start, span.end))"
        ),
        expected,
    )


def test_training_on_empty_corpus_returns_usable_model(spark):
    docs = documents(spark, [])
    model = train_secret_model(label_by_rules(docs))
    assert (
        scan_secrets(docs, model).isEmpty()
        and len(model.spans([f"use {FAKE_SECRET_KEY} here"])[0]) == 1
    )
