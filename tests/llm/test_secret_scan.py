from __future__ import annotations

import hashlib
import re

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from creatorgauge.llm import reports
from creatorgauge.llm.trigram_index import TrigramIndex, build_trigram_query
from tests.llm.corpus import (
    make_edge_case_rows,
    make_document_rows,
    read_sample_rows,
    write_documents,
)
from tests.support import assert_rows

# All credentials in this file are fake test values.
SAMPLE_SECRETS = {
    "github_token": "ghp_" + "Zz" * 18,
    "gitlab_token": "glpat-" + "Zz" * 10,
    "slack_token": "xoxb-" + "Zz" * 6,
    "stripe_key": "sk_test_" + "Zz" * 8,
    "google_key": "AIza" + "Z" * 35,
    "web_token": ".".join(["eyJ" + "Z" * 8] * 3),
    "private_key": "-----BEGIN RSA PRIVATE KEY-----\nZZZZ\n-----END RSA PRIVATE KEY-----",
}
EDGE_CASES = [
    "\U0001f600é API_KEY' : '0123456789abcdef' and PassWd=elevenchars",
    "token=secret = zzzzzzzzzzzzzzzz",
    "toKen=zzzzzzzzzzzzzz ſecret=zzzzzzzzzzzzzz token\t=zzzzzzzzzzzzzz",
    "AKIA" + "Z" * 13 + " xAKIA" + "0" * 16 + " akia" + "Z" * 16,
    "f" * 15 + " " + "f" * 16 + " " + "F" * 16,
    "filler " * 60_000 + "apikey=zzzzzzzzzzzz",
]
ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""

ATOMS = st.sampled_from(
    ["a", "b", "ab", "abc", "Cab", "é", "[ab]", "[^a]", ".", r"\b", "(?=a)", r"\w"]
)
PATTERNS = st.recursive(
    ATOMS,
    lambda inner: st.lists(inner, min_size=2, max_size=3).map("".join)
    | st.builds("({}|{})".format, inner, inner)
    | st.builds("(?i:{})".format, inner)
    | st.builds(
        "(?:{}){}".format, ATOMS, st.sampled_from(["?", "*", "+", "{2}", "{1,3}?"])
    ),
    max_leaves=6,
)


@settings(max_examples=500, deadline=None, database=None)
@given(PATTERNS, st.data())
def test_trigram_index_has_no_false_negatives(pattern, data):
    fragments = st.lists(
        st.sampled_from(["a", "b", "ab", "abc", "Cab", "ABC", "é", " "]), max_size=8
    )
    texts = data.draw(st.lists(fragments.map("".join), min_size=5, max_size=20))
    query = build_trigram_query(pattern)
    candidates = set(TrigramIndex(pa.array(texts), query.trigrams()).candidates(query))
    assert {
        i for i, text in enumerate(texts) if re.search(pattern, text, re.ASCII)
    } <= candidates


def test_report_matches_full_regex_scan(spark, sample_data, empty, tmp_path):
    rows = [
        *read_sample_rows(sample_data / "sf0.01"),
        *make_edge_case_rows(),
        *make_document_rows(EDGE_CASES),
    ]
    rules = {
        "assign": (ASSIGNMENT_PATTERN, 2, 12),
        "access": ("AKIA[A-Z0-9]+", 0, 18),
        "hex": ("[0-9a-f]+", 0, 16),
    }
    expected = []
    for doc_id, text, *_ in rows:
        matches_per_rule = [
            [
                (kind, *match.span())
                for match in re.finditer(pattern, text or "")
                if len(match[group]) >= min_length
            ]
            for kind, (pattern, group, min_length) in rules.items()
        ]
        spans = ",".join(
            ":".join(map(str, span))
            for span in sorted(sum(matches_per_rule, []), key=lambda span: span[1])
        )
        expected.append(
            (
                doc_id,
                *map(len, matches_per_rule),
                hashlib.sha256(spans.encode()).hexdigest(),
                spans,
            )
        )
    assert_rows(
        reports.document_secrets(spark, write_documents(spark, tmp_path, rows)),
        expected,
    )
    assert reports.document_secrets(spark, empty).isEmpty()


def test_assignment_span_starts_at_key_and_min_length_applies_to_value(spark, tmp_path):
    # The credentials are fake test values.
    texts = [
        "é token = '0123456789abcdef'",
        "password = elevenchars",
        "0123456789abcdefapikey=zzzzzzzzzzzz",
    ]
    expected_spans = ["assign:2:27,hex:11:27", "", "hex:0:17,assign:16:35"]
    report = reports.document_secrets(
        spark, write_documents(spark, tmp_path, make_document_rows(texts))
    )
    assert_rows(
        report.select("doc_id", "spans", "base_sha256"),
        [
            (doc_id, spans, hashlib.sha256(spans.encode()).hexdigest())
            for doc_id, spans in enumerate(expected_spans)
        ],
    )
