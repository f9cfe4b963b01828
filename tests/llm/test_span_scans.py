"""Tests for secret and personal data (PII) detection. All credentials, names and numbers are synthetic."""

import base64
import hashlib
import random
import re
import string
from collections import Counter

import numpy as np
import pytest

from staygauge.llm import queries
from staygauge.llm.label_model import estimate_reliabilities, fit_to_soft_labels
from staygauge.llm.personal_data import label_candidates, scan_personal_data
from staygauge.llm.secret_scan import scan_secrets
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    make_corpus,
    write_data_folder,
    make_text,
    read_document_rows,
)


def extract_digits(match: re.Match) -> list[int]:
    return [int(character) for character in match[0] if character.isdigit()]


def passes_luhn(digits: list[int]) -> bool:
    return (
        sum(digits[::-2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[-2::-2])
    ) % 10 == 0


SECRET_RULES = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        lambda match: len(match[2]) >= 12,
    ),
    "access": (r"AKIA[A-Z0-9]+", lambda match: len(match[0]) >= 18),
    "hex": (r"[0-9a-f]+", lambda match: len(match[0]) >= 16),
}
PERSONAL_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda match: True),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda match: max(map(int, match[0].split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([\x20-]?[0-9])+",
        lambda match: 14 <= len(extract_digits(match)) <= 19
        and passes_luhn(extract_digits(match)),
    ),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda match: 10 <= len(extract_digits(match)) <= 15,
    ),
}
SECRET_PARTS = [
    "Token",
    "api_key",
    "PASSWD",
    "ſecret",
    "=",
    " : ",
    '"',
    "AKIA",
    "Q7X2M9K4",
    "0badc0de",
    "😀",
    " ",
    "\n",
]
PERSONAL_PARTS = [
    "4111",
    "1111 ",
    "0000-",
    "7",
    "25.",
    "0255.",
    "1.",
    "+1",
    "(",
    "a",
    "@b.c",
    "_",
    "@",
    ".",
    " ",
    "😀",
]


def reference_spans(text: str, rules: dict) -> list[str]:
    matches = [
        (match.start(), rule_index, f"{kind}:{match.start()}:{match.end()}")
        for rule_index, (kind, (pattern, is_valid)) in enumerate(rules.items())
        for match in filter(is_valid, re.finditer(pattern, text))
    ]
    return [span for *_, span in sorted(matches)]


@pytest.mark.parametrize(
    ("query", "rules", "parts"),
    [
        (queries.secret_spans, SECRET_RULES, SECRET_PARTS),
        (queries.personal_data_spans, PERSONAL_RULES, PERSONAL_PARTS),
    ],
    ids=["secrets", "personal_data"],
)
def test_base_spans_match_reference_regexes(
    spark, data_dir, tmp_path, query, rules, parts
):
    rng = random.Random(1)
    fuzz_texts = ["".join(rng.choices(parts, k=200)) for _ in range(300)]
    edge_case_texts = [
        "1" * 50_000,
        "1 " * 30_000,
        "a@b" + ".c" * 20_000,
        "a@b.c_d@e.f",
        "1.2.3.4.5 999.1.2.3.4",
    ]
    duplicate_rows = [(None, "token=0123456789abcdef of a@b.c")] * 2
    rows = [
        *read_document_rows(spark, data_dir),
        *EDGE_CASE_ROWS,
        *duplicate_rows,
        *enumerate(fuzz_texts + edge_case_texts, 10**6),
    ]

    expected, spans_by_digest = Counter(), {}
    for doc_id, text in rows:
        spans = reference_spans(text or "", rules)
        digest = hashlib.sha256(",".join(spans).encode()).hexdigest()
        expected[
            doc_id,
            *(sum(span.startswith(kind) for span in spans) for kind in rules),
            digest,
        ] += 1
        spans_by_digest[digest] = spans
    assert all(
        any(key[index] for key in expected if key[0] and key[0] >= 10**6)
        for index in range(1, len(rules) + 1)
    )

    result = query(spark, write_data_folder(spark, tmp_path, rows)).collect()
    assert Counter(tuple(row)[:-1] for row in result) == expected
    for row in result:
        base_spans = spans_by_digest[row.base_sha256]
        assert [
            span for span in row.spans.split(",") if span in base_spans
        ] == base_spans


def found_in(scan_fn, spark, texts: list[str]) -> list[list[tuple[str, str]]]:
    scanned = scan_fn(make_corpus(spark, enumerate(texts))).orderBy("doc_id").collect()
    return [
        [(span.kind, text[span.start : span.end]) for span in row.spans]
        for text, row in zip(texts, scanned)
    ]


def test_flags_random_strings_as_secrets_only_in_sensitive_context(spark):
    rng = random.Random(2)
    keys = [
        "".join(
            rng.choices(string.ascii_letters + string.digits, k=rng.randint(20, 60))
        )
        for _ in range(30)
    ]
    secret_texts = [
        f"{make_text(3, 40)}\nAuthorization: Bearer {key}\necho {key}" for key in keys
    ]
    assert found_in(scan_secrets, spark, secret_texts) == [
        [("novel", key)] for key in keys
    ]
    assert not any(
        found_in(
            scan_secrets,
            spark,
            [f"the token expired\nwatch the video {key}" for key in keys],
        )
    )


def test_secret_scan_ignores_dictionary_words_and_identifiers_seen_in_context(spark):
    benign_texts = [
        "signing_key = settings.default_private_key",
        "credential(DATABASE_PASSWORD)",
        "key: xxxxxxxxxxxxxxxxxxxxxxxx",
        "her key responsibilities are many",
        "def zq7_vulpex_krb5_wyx(): ...\ncredential = zq7_vulpex_krb5_wyx_default",
    ]
    text_without_context = "credential = zq7_vulpex_krb5_wyx_default"
    assert [
        bool(spans)
        for spans in found_in(
            scan_secrets, spark, [*benign_texts, text_without_context]
        )
    ] == [False] * 5 + [True]


def test_detects_multiline_and_lowercase_secrets(spark):
    # These keys are synthetic test data.
    body = base64.encodebytes(random.Random(3).randbytes(1200)).decode().strip()
    key = body[:32]
    lowercase_key = "qzkxwvjhtrmplnbgdfsc"
    secrets_by_text = {
        f"-----BEGIN PRIVATE KEY-----\n{body}\n-----END PRIVATE KEY-----": [body],
        f"-----BEGIN PRIVATE KEY-----\n{body[:230]}": body[:230].split(),
        f"client_secret:\r\n\r\n    {key} # rotated\r\nname: app": [key],
        f'{{"api_key":\n  "{key}", "retries": 3}}': [key],
        f"Authorization: Bearer {lowercase_key}": [lowercase_key],
        f"the key is {lowercase_key}": [lowercase_key],
        f"passphrase: {lowercase_key[:14]}": [lowercase_key[:14]],
        f"use the key '{lowercase_key[:14]}'": [lowercase_key[:14]],
        "these are her key\nresponsibilities": [],
    }
    expected = [
        [("novel", value) for value in values] for values in secrets_by_text.values()
    ]
    assert found_in(scan_secrets, spark, list(secrets_by_text)) == expected


def test_classifier_accepts_only_candidates_that_labelers_agree_on(spark):
    pii_by_text = {
        "Dear Maria Garcia, welcome": ("name", "Maria Garcia"),
        "then John Smith said no": ("name", "John Smith"),
        "please call (415) 555-2671 today": ("local_phone", "(415) 555-2671"),
        "phone +1 (415) 555-2671 today": ("phone", "+1 (415) 555-2671"),
        "her SSN is 219-09-9999": ("national_id", "219-09-9999"),
        "IBAN DE89 3704 0044 0532 0130 00": ("iban", "DE89 3704 0044 0532 0130 00"),
        "he was born on 1984-03-02": ("birth_date", "1984-03-02"),
        "she lives at 12 Elm Street now": ("address", "12 Elm Street"),
        "write to anna [at] post [dot] org": (
            "masked_email",
            "anna [at] post [dot] org",
        ),
    }
    benign_texts = [
        "in New York or at Acme Company",
        "order 123-456-7890",
        "release 2024-01-15",
        "see 3 Little Pigs",
    ]
    detected_spans = found_in(
        scan_personal_data,
        spark,
        [*pii_by_text, *benign_texts, "Lorem Ipsum Dolor Sit " * 500],
    )
    assert detected_spans == [[span] for span in pii_by_text.values()] + [[]] * 5


def test_every_adjacent_pair_of_capitalised_words_is_a_name_candidate(spark):
    texts = [
        "Then John Smith said",
        "😀 Yesterday Mr Jürgen Müller Met Maria Garcia, and Then Anna Weber",
    ]
    candidates = (
        label_candidates(make_corpus(spark, [(1, texts[1])])).orderBy("start").collect()
    )
    assert [texts[1][row.start : row.end] for row in candidates] == [
        "Yesterday Mr",
        "Jürgen Müller",
        "Müller Met",
        "Met Maria",
        "Maria Garcia",
        "Then Anna",
        "Anna Weber",
    ]
    first_spans, second_spans = found_in(scan_personal_data, spark, texts)
    assert first_spans == [("name", "John Smith")]
    assert second_spans == [
        ("name", name) for name in ("Jürgen Müller", "Maria Garcia", "Anna Weber")
    ]


def test_distinct_groups_of_negative_candidates_yield_no_false_positives(spark):
    texts = [
        *["Lorem Lorem " * 50] * 300,
        *["the General Public License"] * 200,
        *["so. Dolor Sit amet"] * 100,
    ]
    assert not any(found_in(scan_personal_data, spark, texts))


def test_estimates_reliabilities_without_ground_truth():
    rng = np.random.default_rng(0)
    ground_truth = rng.random(40_000) < 0.3
    accuracy = np.array([0.95, 0.85, 0.75, 0.55, 0.5])
    votes = np.where(
        (rng.random((40_000, 5)) < accuracy) == ground_truth[:, None], 1, -1
    ) * (rng.random((40_000, 5)) < 0.8)
    patterns, inverse, counts = np.unique(
        votes, axis=0, return_inverse=True, return_counts=True
    )
    model = estimate_reliabilities(patterns, counts, prior=0.5)
    p_negative, _, p_positive = model.reliabilities[:, 1].T
    assert model.true_share == pytest.approx(0.3, abs=0.02)
    assert p_positive / (p_positive + p_negative) == pytest.approx(accuracy, abs=0.03)

    features = np.column_stack([np.ones(len(patterns)), patterns > 0, patterns < 0])
    predictions = (
        features @ fit_to_soft_labels(features, model.posteriors, counts) > 0
    )[inverse]
    assert (predictions == ground_truth).mean() > (
        (votes.sum(axis=1) > 0) == ground_truth
    ).mean() + 0.03
