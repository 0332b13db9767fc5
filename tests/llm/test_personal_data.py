"""Tests for PII detection and redaction. All addresses, numbers and credentials are synthetic."""

import hashlib
import random
import re

import pytest

from tests.llm.samples import (
    EDGE_CASE_ROWS,
    assert_filtered_rows,
    documents,
    read_texts_by_id,
    with_conflicting_columns,
)
from tests.support.tables import assert_rows_equal, get_executed_plan, create_df
from tidemill.llm import jobs, personal_data, span_practice

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
REDACTIONS = {
    "Ring the office, phone 555 0142, before noon": "Ring the office, phone [TEL], before noon",
    "or try (202) 555-0117 instead": "or try [TEL] instead",
    "😀 +1 (202) 555-0117 😀": "😀 [PHONE] 😀",
    "her SSN is 219099999": "her SSN is [SSN]",
    "He was born 1984-03-17 in town": "He was born [BIRTHDATE] in town",
    "send it to DE89 3704 0044 0532 0130 00 today": "send it to [IBAN] today",
    "seen from 2001:db8::8a2e:7334 twice": "seen from [NETADDRESS] twice",
    "ask jo.doe [at] example [dot] net": "ask [MAILBOX]",
    "login with password=zq81kfm20xw now": "login with password=[SECRET] now",
    "10.0.0.1@example.com": "[EMAIL]",
}
NON_PII_TEXTS = [
    "Your order 5550142987 has shipped",
    "The report was published 1984-03-17",
    "fixed in commit 3f9a1c07be55d2e8a41b6c90d7f3e2a1b4c5d6e7",
    "The war of 1914-1918 ended at 11:00:00",
    "a total of 219099999 items",
]


@pytest.fixture(scope="module")
def detector(spark):
    return personal_data.fit(span_practice.generate_annotated_sentences(spark))


def reference_spans(text):
    for kind, pattern in REFERENCE_PATTERNS.items():
        for match in re.finditer(pattern, text):
            digits = [int(digit) for digit in re.findall("[0-9]", match[0])][::-1]
            luhn_sum = sum(digits[::2]) + sum(
                sum(divmod(2 * digit, 10)) for digit in digits[1::2]
            )
            if (
                kind == "email"
                or (kind == "ip" and max(map(int, match[0].split("."))) <= 255)
                or (kind == "card" and 13 <= len(digits) <= 19 and luhn_sum % 10 == 0)
                or (kind == "phone" and 9 <= len(digits) <= 15)
            ):
                yield kind, *match.span()


def test_report_contains_exactly_reference_spans_and_credentials(spark, small_dir):
    texts = read_texts_by_id(small_dir)
    for row in jobs.personal_data_report(spark, small_dir).collect():
        text = texts.pop(row.doc_id)
        base_spans = [
            f"{kind}:{start}:{end}" for kind, start, end in reference_spans(text)
        ]
        assert list(row[1:5]) == [
            sum(span.startswith(kind) for span in base_spans)
            for kind in REFERENCE_PATTERNS
        ]
        assert (
            row.base_sha256 == hashlib.sha256(",".join(base_spans).encode()).hexdigest()
        )
        credentials = re.finditer(
            r'(?<=password=)\w+|(?<=token = ")\w+|AKIA\w{16}', text
        )
        assert row.spans == ",".join(
            [
                *base_spans,
                *(f"secret:{match.start()}:{match.end()}" for match in credentials),
            ]
        )
    assert not texts


def test_linear_time_patterns_match_reference_patterns(spark, detector):
    rng = random.Random(0)
    fragments = [*"a.@+-_ ()é😀٣\n", "1", "0", "25", "256", "0000000000007", "1.2.3"]
    fragments += ["b@c.d", "4111 1111 1111 1111", "+49 30"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(3000)]
    spans_df = personal_data.spans(documents(spark, enumerate(texts)), detector).drop(
        "text_hash", "probability"
    )
    expected = [
        (doc_id, *span)
        for doc_id, text in enumerate(texts)
        for span in reference_spans(text)
    ]
    assert {row[1] for row in expected} == set(REFERENCE_PATTERNS)
    assert_rows_equal(
        spans_df.filter(spans_df.kind.isin(*REFERENCE_PATTERNS)), expected
    )


def test_uses_context_to_disambiguate_pii(spark, detector):
    docs = documents(spark, enumerate([*REDACTIONS, *NON_PII_TEXTS]))
    assert_rows_equal(
        personal_data.redact_documents(docs, detector),
        enumerate([*REDACTIONS.values(), *NON_PII_TEXTS]),
    )
    plan = get_executed_plan(personal_data.spans(docs, detector))
    assert not any(
        operator in plan for operator in ("Python", "Arrow", "UDF", "ExistingRDD")
    )


def test_selects_best_thresholds_meeting_precision_target(spark):
    predictions = [("tel", 0.9, 1)] * 9 + [
        ("tel", 0.7, 1),
        ("tel", 0.5, 0),
        ("tel", 0.5, 0),
        ("ssn", 0.9, 0),
    ]
    thresholds = personal_data._select_thresholds(
        create_df(spark, predictions, "kind string, probability double, label int"), 0.9
    )
    assert thresholds == {"tel": pytest.approx(0.6)}


def test_long_repetitive_inputs_do_not_hang_or_overflow(spark, detector):
    texts = [
        "a" * 500_000 + "@ 1",
        "1 " * 200_000,
        "a@" + "b." * 200_000 + "c",
        "a@b.cd, " * 30_000,
        "7" * 300_000,
    ]
    spans_df = personal_data.spans(documents(spark, enumerate(texts)), detector)
    assert_rows_equal(
        spans_df.groupBy("doc_id", "kind").count(),
        [(2, "email", 1), (3, "email", 30_000)],
    )


def test_handles_edge_case_rows(spark, detector):
    docs = with_conflicting_columns(
        documents(
            spark, [*EDGE_CASE_ROWS, *2 * [(None, "to a@example.com or 10.0.0.1")]]
        )
    )
    assert_filtered_rows(
        personal_data.redact_documents(docs, detector),
        docs,
        [*EDGE_CASE_ROWS, *2 * [(None, "to [EMAIL] or [IP]")]],
    )


def test_handles_empty_tables(spark, no_docs, detector):
    assert_filtered_rows(personal_data.redact_documents(no_docs, detector), no_docs, [])
    untrained_detector = personal_data.fit(
        span_practice.generate_annotated_sentences(spark, 0)
    )
    docs = documents(spark, [(1, "a@example.com, (202) 555-0117")])
    assert_rows_equal(
        personal_data.redact_documents(docs, untrained_detector),
        [(1, "[EMAIL], (202) 555-0117")],
    )
