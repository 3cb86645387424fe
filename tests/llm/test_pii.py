"""PII detection and redaction tests. All addresses and numbers are synthetic or published test values."""

import hashlib
import re
import time

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from curbcast.llm.pii import (
    find_pii,
    passes_luhn,
    passes_mod97,
    find_pii_spans,
    redact_pii,
)
from curbcast.llm.queries import CORE_PII_KINDS, personal_data
from tests.llm.texts import (
    documents,
    normalize_row_order,
    make_edge_case_rows,
    get_physical_plan,
)

CARD_NUMBER = "4111 1111 1111 1111"


def is_luhn_valid(digits):
    values = [int(digit) * (1 + i % 2) for i, digit in enumerate(reversed(digits))]
    return sum(value - 9 * (value > 9) for value in values) % 10 == 0


def reference_spans(text):
    """Return spans for the four core PII kinds using standard regexes and validators."""

    def extract_digits(span):
        return re.sub("[^0-9]", "", span)

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda span: max(map(int, span.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda span: 16 <= len(extract_digits(span)) <= 19
            and is_luhn_valid(extract_digits(span)),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda span: 8 <= len(extract_digits(span)) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def spans(text, **options):
    return find_pii_spans(pa.array([text]), **options)[0]


TEXT_FRAGMENTS = [
    "a",
    "_",
    "@",
    ".",
    "-",
    " ",
    "+",
    "(",
    "1",
    "007",
    "256",
    "1.2.3.4",
    "b@c.de",
    CARD_NUMBER,
    "😀",
    " order ",
    "+4930",
]


@settings(deadline=None, max_examples=600)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=14).map("".join))
def test_core_pii_kinds_match_reference_in_any_context(text):
    assert [
        span[:3] for span in spans(text) if span.kind in CORE_PII_KINDS
    ] == reference_spans(text)


def test_checksums_detect_single_digit_errors():
    assert passes_luhn("79927398713") and passes_mod97("GB82 WEST 1234 5698 7654 32")
    assert not any(passes_luhn(f"7992739871{digit}") for digit in "012456789")
    assert not any(
        passes_mod97(f"GB82 WEST 1234 5698 7654 3{digit}") for digit in "013456789"
    )


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("a@b.cd_e@f.gh", [("email", "a@b.cd"), ("email", "_e@f.gh")]),
        ("999.1.2.3.4 and 4111 1111 1111 1112", []),
        (
            "to GB82 WEST 1234 5698 7654 32 NOW",
            [("iban", "GB82 WEST 1234 5698 7654 32")],
        ),
        ("to GB83 WEST 1234 5698 7654 32", []),
        ("at 2001:db8::1, 12:30:45 or a::b", [("ipv6", "2001:db8::1")]),
        ("Amex 378282246310005", [("short_card", "378282246310005")]),
        ("lot 378282246310005", []),
        ("call (212) 555-0123", [("local_phone", "(212) 555-0123")]),
        ("call about order 212-555-0123", []),
        ("call +1 (212) 555-0123", [("phone", "+1 (212) 555-0123")]),
        ("SSN 123-45-6789, SSN 666-45-6789", [("ssn", "123-45-6789")]),
    ],
)
def test_matches_are_filtered_by_validators_and_context(text, expected):
    assert [
        (span.kind, text[span.start : span.end]) for span in spans(text)
    ] == expected


def test_only_nearby_context_words_affect_score():
    texts = [
        "server 10.0.0.1",
        "10.0.0.1",
        "server" + " " * 60 + "10.0.0.1",
        "10.0.0.1 release",
    ]
    assert [spans(text)[0].score for text in texts] == [1.0, 0.7, 0.7, 0.5]
    assert not spans("version 10.0.0.1", min_score=0.6)


def test_repetitive_input_is_scanned_in_linear_time():
    repetitive_text = " x ".join(
        fragment * 200_000 for fragment in ("a", "0", "1 ", "a.", "(", ":")
    )
    start = time.process_time()
    matches = spans(f"+1{repetitive_text} x {'0' * 5000}1.2.3.4 x a@b.cd")
    assert [span.kind for span in matches] == ["email", "ip"]
    assert time.process_time() - start < 20


def test_find_pii_scans_every_row_without_a_shuffle(spark):
    rows = make_edge_case_rows(["😀 a@b.cd", "word " * 30_000 + CARD_NUMBER])
    pii_df = find_pii(
        documents(spark, rows).withColumns(
            {"pii": lit(1), "result": lit(2), "a.b": lit(3)}
        )
    )
    assert pii_df.columns == ["doc_id", "text", "pii", "result", "a.b"]
    assert "Exchange" not in get_physical_plan(pii_df)
    result = [(row.doc_id, [span[:3] for span in row.pii]) for row in pii_df.collect()]
    assert normalize_row_order(result) == normalize_row_order(
        (key, reference_spans(text)) for key, text in rows
    )
    assert find_pii(documents(spark, [])).collect() == []


def test_redaction_merges_overlapping_spans_and_preserves_other_data(spark):
    texts = [f"é {CARD_NUMBER}, or 1.2.3.4@b.cd.", None, "", "nothing here"]
    redacted_df = redact_pii(
        documents(spark, enumerate(texts)).withColumn("redacted", lit("mine"))
    )
    expected = ["é <CARD>, or <EMAIL>.", *texts[1:]]
    assert sorted(redacted_df.collect()) == [
        (key, text, "mine") for key, text in enumerate(expected)
    ]


def test_query_matches_reference_on_sample_corpus(spark, sample_dir, sample_texts):
    rows = personal_data(spark, sample_dir).collect()
    assert len(rows) == len(sample_texts)
    for row in rows:
        expected = reference_spans(sample_texts[row.doc_id])
        serialized = ",".join(":".join(map(str, span)) for span in expected)
        assert row.base_sha256 == hashlib.sha256(
            serialized.encode()
        ).hexdigest() and row.spans.startswith(serialized)
        assert row[1:5] == tuple(
            sum(span[0] == kind for span in expected) for kind in CORE_PII_KINDS
        )
