"""Test PII detection against reference regular expressions, plus the weak supervision model.

All names, addresses, numbers and credentials in this file are synthetic.
"""

import hashlib
import random
import re

import numpy as np
import pyarrow.parquet as pq
import pytest

from filinglens.llm.pii import FEATURES, PiiDetector
from filinglens.llm.pii_model import estimate_reliabilities, fit_span_model
from filinglens.llm.queries import personal_data
from tests.build import arrow, frame
from tests.compare import collect_sorted
from tests.llm.corpus import (
    documents,
    generate_text,
    load_sample_texts,
    with_edge_case_texts,
)


def digits(value: str) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", value)]


def is_card(value: str) -> bool:
    luhn_sum = sum(
        sum(divmod(digit * (1 + position % 2), 10))
        for position, digit in enumerate(digits(value)[::-1])
    )
    return 13 <= len(digits(value)) <= 19 and luhn_sum % 10 == 0


REFERENCE_DETECTORS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda value: all(int(octet) <= 255 for octet in value.split(".")),
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 9 <= len(digits(value)) <= 15,
    ),
}

MASKING_CASES = {
    "🙂 Write to jo.doe+x@mail.example.org.": "🙂 Write to [EMAIL].",
    "from 203.0.113.7, not 203.0.113.256": "from [IP], not 203.0.113.256",
    "4111 1111 1111 1111 but not 4111111111111112": "[CARD] but not 4111111111111112",
    "card number: 4111 1111 1111 1112": "card number: [CARD]",
    "Ring +1 (555) 555-0123 or call me at 555-555-0188 today": "Ring [PHONE] or call me at [LOCAL_PHONE] today",
    "jo [at] example [dot] org": "[SPELLED_EMAIL]",
    "SSN 123-45-6789 and IBAN DE89 3704 0044 0532 0130 00.": "SSN [NATIONAL_ID] and IBAN [IBAN].",
    'password=hunter2222 and token = "0a1b2c3d4e5f60718293a4b5"': 'password=[SECRET] and token = "[SECRET]"',
    "Dear Zorblat Quux, greet Maria Schmidt at 12 Madeup Street.": "Dear [PERSON], greet [PERSON] at [ADDRESS].",
    "root@192.0.2.1": "[EMAIL]",
}
NON_PII_TEXTS = [
    "Under the Apache License, Version 2.0 of 2004-01-31: everything is fine in New York.",
    "See commit 0a1b2c3d4e5f60718293a4b5 and order 1234 5678 from 1999-2004, page 12.",
    generate_text(1, 200),
    "",
    None,
]


def test_base_spans_match_reference_regexes(spark, small_sample, tmp_path):
    rng = random.Random(1)
    fragments = [
        *"0129 .-+@()aé🙂\n",
        "25",
        "255.",
        "256",
        "007.",
        "4111111111111111",
        "a@b.c",
        "+49 30 1234",
    ]
    fuzz_texts = ["".join(rng.choices(fragments, k=40)) for _ in range(400)]
    edge_cases = [
        "a@b.c_d@e.f+g@h.i",
        "1.2.3.4.5.6.7.8",
        "0000000000255.0.00.1",
        "9" * 4000,
        "1.2.3.4 a@b.cd " * 400,
    ]
    texts = with_edge_case_texts(
        load_sample_texts(small_sample), *fuzz_texts, *edge_cases, *MASKING_CASES
    )
    pq.write_table(
        arrow("doc_id bigint, text string", list(texts.items())),
        tmp_path / "documents.parquet",
    )
    result_df = personal_data(spark, str(tmp_path))
    assert not re.search(
        "Python|Arrow|Exchange",
        result_df._jdf.queryExecution().executedPlan().toString(),
    )
    rows_by_id = {row.doc_id: row for row in result_df.collect()}
    assert rows_by_id.keys() == texts.keys()
    for doc_id, text in texts.items():
        spans_by_kind = {
            kind: [
                f"{kind}:{match.start()}:{match.end()}"
                for match in re.finditer(pattern, text or "")
                if is_valid(match[0])
            ]
            for kind, (pattern, is_valid) in REFERENCE_DETECTORS.items()
        }
        expected_spans, row = sum(spans_by_kind.values(), []), rows_by_id[doc_id]
        assert [row[f"n_{kind}"] for kind in REFERENCE_DETECTORS] == [
            len(spans) for spans in spans_by_kind.values()
        ], text
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(expected_spans).encode()).hexdigest()
        ), text
        assert [
            span for span in row.spans.split(",") if span in set(expected_spans)
        ] == expected_spans


def test_mask_replaces_only_pii(spark):
    long_texts = [
        "a" * 300_000 + " @",
        "1 " * 100_000,
        "b." * 100_000 + "c@d" + ".e" * 50_000,
    ]
    expected = (
        MASKING_CASES
        | {text: text for text in [*NON_PII_TEXTS, *long_texts[:2]]}
        | {long_texts[2]: "[EMAIL]"}
    )
    expected["é" * 3000 + " a@b.cd x" * 3000] = "é" * 3000 + " [EMAIL] x" * 3000
    rows = [(None, text, index, "kept") for index, text in enumerate(expected)]
    docs_df = frame(
        spark, "doc_id bigint, text string, spans int, finder string", rows * 2
    )
    masked_df = PiiDetector(docs_df).mask(docs_df)
    assert masked_df.columns == docs_df.columns
    assert collect_sorted(masked_df, "spans", "text") == sorted(
        list(enumerate(expected.values())) * 2, key=lambda row: row[0]
    )


def test_detector_fitted_on_empty_corpus_falls_back_to_priors(spark):
    detector = PiiDetector(documents(spark, []))
    [(_, spans)] = detector.find(
        documents(spark, ["call 555-555-0188 or a@b.cd"])
    ).collect()
    assert [(span.kind, span.start, span.end, span.base) for span in spans] == [
        ("local_phone", 5, 17, False),
        ("email", 21, 27, True),
    ]


def test_expectation_maximisation_recovers_reliabilities_that_contradict_priors():
    rng = np.random.default_rng(1)
    accuracies = np.array([0.7, 0.95, 0.85, 0.6])
    labels = rng.choice([-1, 1], (50_000, 1))
    votes = np.where(rng.random((len(labels), 4)) < accuracies, labels, -labels) * (
        rng.random((len(labels), 4)) < 0.7
    )
    assert estimate_reliabilities(
        *np.unique(votes, axis=0, return_counts=True)
    ) == pytest.approx(accuracies, abs=0.02)


def test_classifier_accepts_unlabelled_spans_only_if_features_match_positives():
    positive_features = [1] * len(FEATURES)
    negative_features = [-1] * len(FEATURES)
    signatures = np.array(
        [
            [0, 1, 1, 1, *positive_features],
            [0, 0, 0, 0, *positive_features],
            [0, -1, 0, -1, *negative_features],
            [0, 0, 0, 0, *negative_features],
        ]
    )
    weights = np.array(
        fit_span_model(signatures, np.array([10**9, 10**6, 10**9, 10**6])).weights
    )
    log_odds = weights[np.arange(signatures.shape[1]), signatures + 1].sum(axis=1)
    assert (log_odds > 0).tolist() == [True, True, False, False]
