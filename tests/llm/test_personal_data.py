"""Test PII detection against reference regular expressions. All addresses and numbers are synthetic."""

import random
import re
from collections import Counter

from pyspark.sql.functions import lit

from gradewell.llm.personal_data import find_personal_data, redact_personal_data
from tests.llm.corpora import EDGE_CASE_ROWS, value_counts, documents

CARD = "4111 1111 1111 1111"
SNIPPETS = [
    *"@.+- ()é😀\n",
    " ",
    "a",
    "b.c",
    "x@y.z",
    "1",
    "007",
    "255.",
    "256.",
    "1.2.3",
    "+49 30 ",
    "5550100",
    CARD,
]


def extract_digits(value):
    return [int(digit) for digit in re.findall("[0-9]", value)]


def passes_luhn(value):
    return (
        sum(
            sum(divmod(digit * (1 + i % 2), 10))
            for i, digit in enumerate(extract_digits(value)[::-1])
        )
        % 10
        == 0
    )


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([\x20-]?[0-9])+",
        lambda value: 13 <= len(extract_digits(value)) <= 19 and passes_luhn(value),
    ),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}


def collect_spans(spark, texts):
    rows = (
        find_personal_data(documents(spark, list(enumerate(texts))))
        .select("doc_id", "spans")
        .collect()
    )
    return [spans for _, spans in sorted(rows)]


def test_unambiguous_pii_kinds_match_reference_regexes(spark):
    rng = random.Random(0)
    texts = ["a@b.c_d@e.f", "0000000000000000000001.2.3.4"]
    texts += ["".join(rng.choices(SNIPPETS, k=25)) for _ in range(2000)]
    seen_kinds = set()
    for text, spans in zip(texts, collect_spans(spark, texts), strict=True):
        expected = {
            (kind, *match.span())
            for kind, (pattern, is_valid) in REFERENCE_RULES.items()
            for match in re.finditer(pattern, text)
            if is_valid(match[0])
        }
        assert {
            span[:3] for span in spans if span.kind in REFERENCE_RULES
        } == expected, text
        seen_kinds |= {kind for kind, _, _ in expected}
    assert seen_kinds == set(REFERENCE_RULES)


def test_matches_are_validated_by_checksum_and_scored_by_context(spark):
    cases = {
        "pay GB82 WEST 1234 5698 7654 32 now": [("iban", 0.85)],
        "IBAN: GB82WEST12345698765432": [("iban", 1.0)],
        "IBAN: GB83WEST12345698765432": [],
        f"{CARD} 12 2031": [("pan", 0.55)],
        f"order {CARD} 12 2031": [],
        f"Visa {CARD}": [("card", 1.0)],
        "Visa 4111 1111 1111 1112": [],
        "version 1.2.3.4": [("ip", 0.3)],
        "123-45-6789": [],
        "123-45-6789 is the SSN": [("ssn", 0.75)],
        "SSN 666-45-6789": [],
        "hotel 202-555-0100": [],
        "TÉLÉPHONE 202-555-0100": [("tel", 0.65)],
        "call +1 (202) 555-0100": [("phone", 0.95)],
    }
    actual = [
        [(span.kind, span.score) for span in spans]
        for spans in collect_spans(spark, cases)
    ]
    assert dict(zip(cases, actual)) == cases


def test_handles_long_character_runs_and_many_spans(spark):
    texts = [
        "7" * 300_000,
        "1 " * 150_000,
        "a" * 300_000 + " @",
        "a@b" + ".c" * 100_000,
        "é a@b.cd " * 20_000,
    ]
    spans_per_text = collect_spans(spark, texts)
    assert list(map(len, spans_per_text)) == [0, 0, 0, 1, 20_000]
    assert spans_per_text[-1][-1][:3] == ("email", 179_993, 179_999)


def test_redaction_changes_only_pii_spans_and_n_chars(spark):
    cases = {
        1: ("😀 ann@example.org, 10.0.0.1", "😀 [EMAIL], [IP]"),
        2: ("to 1.2.3.4@example.org!", "to [EMAIL]!"),
    }
    cases[3] = (
        "é" * 3000 + f" {CARD} " + "😀" * 3000,
        "é" * 3000 + " [CARD] " + "😀" * 3000,
    )
    rows = [*EDGE_CASE_ROWS, *((doc_id, text) for doc_id, (text, _) in cases.items())]
    input_df = documents(spark, rows).withColumn("n_chars", lit(None).cast("long"))
    redacted_df = redact_personal_data(input_df)
    assert redacted_df.dtypes == input_df.dtypes
    expected = [(*row, None) for row in EDGE_CASE_ROWS] + [
        (doc_id, redacted, len(redacted)) for doc_id, (_, redacted) in cases.items()
    ]
    assert value_counts(redacted_df, "doc_id", "text", "n_chars") == Counter(expected)


def test_empty_input_returns_no_rows(spark):
    assert find_personal_data(documents(spark, [])).collect() == []
