# All credentials in this file are synthetic test data.
import random
import re
from dataclasses import replace

import pytest

from corpusml.llm import jobs
from corpusml.llm.secret_ledger import SecretLedger
from corpusml.llm.secret_rules import DEFAULT_RULES, Rule
from corpusml.operators.frames import create_small_dataframe
from tests.llm.helpers import EDGE_CASE_TEXTS, documents, generate_text

ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
SECRET_RULES = {
    "assign": (ASSIGNMENT_PATTERN, 2, 12),
    "access": (r"AKIA[A-Z0-9]+", 0, 18),
    "hex": (r"[0-9a-f]+", 0, 16),
}
FRAGMENTS = [
    *"\"' :=\n😀",
    "token=",
    "Secret: ",
    "API_KEY",
    "toKen=",
    "AKIA",
    "EXAMPLE",
    "0123abcd",
    "12345678",
    "xyz",
]


def find_secrets_brute_force(text):
    matches = [
        (match.start(), rule_index, kind, match.end())
        for rule_index, (kind, (pattern, group, min_length)) in enumerate(
            SECRET_RULES.items()
        )
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(matches)]


def create_revisions_df(spark, *rows):
    return create_small_dataframe(spark, rows, "path string, revision int, text string")


@pytest.mark.parametrize("max_announced_blobs", [0, 10**6])
def test_findings_match_brute_force(
    spark, tmp_path, many_partitions, max_announced_blobs
):
    rng = random.Random(1)
    random_texts = ["".join(rng.choices(FRAGMENTS, k=30)) for _ in range(600)]
    long_texts = [
        generate_text(1, 100_000) + " passwd='abcdefghijkl'",
        "0123456789abcdef é " * 20_000,
    ]
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, *random_texts, *long_texts]),
        (None, random_texts[0]),
        *[(9, random_texts[1])] * 700,
    ]
    result_df = SecretLedger(spark, str(tmp_path / "ledger")).scan(
        documents(spark, rows), max_announced_blobs
    )
    actual = [(row.doc_id, list(map(tuple, row.spans))) for row in result_df.collect()]
    assert sorted(actual, key=repr) == sorted(
        ((doc_id, find_secrets_brute_force(text)) for doc_id, text in rows), key=repr
    )


def test_scans_only_new_blob_rule_pairs(spark, tmp_path):
    path, pin, tag = (
        str(tmp_path / "ledger"),
        Rule("pin", "pin [0-9]+"),
        Rule("tag", "#[a-z]+"),
    )

    def scan(rules, *rows):
        ledger = SecretLedger(spark, path, rules)
        existing_entries = ledger.entries().collect()
        findings = {
            (row.path, row.revision): row.spans
            for row in ledger.scan(create_revisions_df(spark, *rows)).collect()
        }
        return findings, sorted(
            row.rule_versions
            for row in ledger.entries().collect()
            if row not in existing_entries
        )

    initial_rows = [
        ("a", 1, "pin 12 #x"),
        ("copy", 1, "pin 12 #x"),
        ("a", 2, "removed"),
    ]
    spans = [("pin", 0, 6), ("tag", 7, 9)]
    expected = {("a", 1): spans, ("copy", 1): spans, ("a", 2): []}
    assert scan([pin, tag], *initial_rows) == (
        expected,
        [[pin.version, tag.version]] * 2,
    )
    assert scan([pin, tag], *initial_rows, ("a", 3, "pin 12 #x")) == (
        expected | {("a", 3): spans},
        [],
    )

    strict_pin = replace(pin, min_length=8)
    findings, scanned_versions = scan(
        [strict_pin, tag], initial_rows[0], ("b", 1, "pin 1234")
    )
    assert findings == {("a", 1): [("tag", 7, 9)], ("b", 1): [("pin", 0, 8)]}
    assert scanned_versions == [[strict_pin.version], [strict_pin.version, tag.version]]


def test_duplicate_ledger_entries_are_reported_once(spark, tmp_path):
    ledger = SecretLedger(spark, str(tmp_path / "ledger"))
    df = create_revisions_df(spark, ("a", 1, "f" * 16))
    ledger.scan(df)
    ledger.entries().write.parquet(str(tmp_path / "ledger"), mode="append")
    assert [row.spans for row in ledger.scan(df).collect()] == [[("hex", 0, 16)]]


def test_detects_private_keys_jwts_and_bearer_tokens(spark, tmp_path):
    samples = {
        "pem": "-----BEGIN RSA PRIVATE KEY-----\nbWFkZSB1cA==\n-----END RSA PRIVATE KEY-----",
        "jwt": f"eyJ{'x' * 10}.eyJ{'y' * 10}.{'z' * 20}",
        "bearer": f"Bearer {'q' * 24}",
    }
    df = create_revisions_df(
        spark, *((kind, 1, f"a {text}, b") for kind, text in samples.items())
    )
    findings = (
        SecretLedger(spark, str(tmp_path / "ledger"), DEFAULT_RULES).scan(df).collect()
    )
    assert {row.path: row.spans for row in findings} == {
        k: [(k, 2, 2 + len(text))] for k, text in samples.items()
    }


def test_empty_table(spark, tmp_path):
    assert (
        SecretLedger(spark, str(tmp_path / "ledger"))
        .scan(create_revisions_df(spark))
        .collect()
        == []
    )


def test_report_on_sample_corpus(spark, medium_data):
    texts = dict(
        jobs.read(spark, medium_data, "documents").select("doc_id", "text").collect()
    )
    report = jobs.secrets(spark, medium_data).collect()
    assert len(report) == len(texts) and any(row.spans for row in report)
    for doc_id, *counts, _, serialized_spans in report:
        spans = find_secrets_brute_force(texts[doc_id])
        assert counts == [
            sum(span[0] == kind for span in spans) for kind in SECRET_RULES
        ]
        assert serialized_spans == ",".join("{}:{}:{}".format(*span) for span in spans)
