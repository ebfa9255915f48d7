# All addresses, numbers and accounts in this file are synthetic test data.
import hashlib
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from corpusml.llm import jobs
from corpusml.llm.pii import find_pii, find_spans, mask_personal_data
from tests.llm.helpers import EDGE_CASE_TEXTS, documents, generate_text


def extract_digits(text):
    return [int(character) for character in text if character.isdigit()]


def is_card(text):
    digits = extract_digits(text)[::-1]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 14 <= len(digits) <= 19 and luhn_sum % 10 == 0


PII_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda text: max(map(int, text.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda text: 10 <= len(extract_digits(text)) <= 15,
    ),
}
FRAGMENTS = [
    *"@.+- ()aé٣09",
    "a@b.c",
    "1.2",
    "255.",
    "256",
    "4111111111111111",
    "0000",
    "+1 (555) ",
    "555-0100",
]


def find_pii_brute_force(text):
    matches = [
        (match.start(), rule_index, kind, match.end())
        for rule_index, (kind, (pattern, is_valid)) in enumerate(PII_RULES.items())
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(matches)]


@settings(deadline=None, max_examples=1500)
@given(st.lists(st.sampled_from(FRAGMENTS), min_size=5, max_size=25).map("".join))
def test_anchor_expansion_matches_brute_force(text):
    assert [
        span for span in find_spans(text) if span.kind in PII_RULES
    ] == find_pii_brute_force(text)


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        (
            "write to ann [at] example [dot] org.",
            [("mailbox", "ann [at] example [dot] org")],
        ),
        ("see ftp://ann:pw@host/x and https://host/a@b", [("login", "ann:pw")]),
        (
            "IBAN: GB82 WEST 1234 5698 7654 32, thanks",
            [("iban", "GB82 WEST 1234 5698 7654 32")],
        ),
        ("IBAN GB83WEST12345698765432", []),
        (
            "Account no. 00123456; SSN 000-12-3456",
            [("account", "00123456"), ("account", "000-12-3456")],
        ),
        ("an account of 1914, subaccount 1234567", []),
        (
            "at 12 Old Mill Road, not 3 Big Roadblocks",
            [("address", "12 Old Mill Road")],
        ),
    ],
)
def test_detects_pii_from_url_schemes_and_context_keywords(text, expected):
    assert [
        (kind, text[start:end]) for kind, start, end in find_spans(text)
    ] == expected


@pytest.mark.parametrize("unit", ["1", "1.", "a@", "+1", "(at)", "://a", " Road"])
def test_repeated_anchors_are_scanned_in_linear_time(unit):
    assert find_spans(unit * 100_000 + ".1.1.1 ann@example.org")[-1].kind == "email"


def test_edge_case_rows_are_scanned_and_masked(spark):
    long_text = generate_text(1, 100_000)
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "😀 10.0.0.1@example.org!"),
        *[(50, f"{long_text} +1 (555) 555-0100")] * 2,
    ]
    df = documents(spark, rows)
    assert [row.spans for row in find_pii(df).collect()] == [
        *[[]] * len(EDGE_CASE_TEXTS),
        [("email", 2, 22), ("ip", 2, 10)],
        *[[("phone", len(long_text) + 1, len(long_text) + 18)]] * 2,
    ]
    masked_df = mask_personal_data(df)
    assert masked_df.columns == df.columns
    assert [row.text for row in masked_df.collect()] == [
        *EDGE_CASE_TEXTS,
        "😀 <EMAIL>!",
        *[f"{long_text} <PHONE>"] * 2,
    ]
    assert find_pii(documents(spark, [])).collect() == []


def test_report_on_sample_corpus(spark, medium_data):
    texts = dict(
        jobs.read(spark, medium_data, "documents").select("doc_id", "text").collect()
    )
    report = jobs.personal_data(spark, medium_data).collect()
    assert len(report) == len(texts) and any(row.spans for row in report)
    for doc_id, *counts, checksum, _ in report:
        spans = find_pii_brute_force(texts[doc_id])
        assert counts == [sum(span[0] == kind for span in spans) for kind in PII_RULES]
        assert (
            checksum
            == hashlib.sha256(
                ",".join("{}:{}:{}".format(*span) for span in spans).encode()
            ).hexdigest()
        )
