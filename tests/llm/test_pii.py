"""All addresses and numbers in these tests are synthetic."""

import hashlib
import random
import re

import pytest

from linepulse.llm import queries
from linepulse.llm.identifiers import PII_TYPES, base_spans, mentions
from linepulse.llm.pii import find_personal_data, mask_personal_data
from linepulse.storage.scratch import create_local_df
from tests.compare import to_dicts, sort_rows, to_sorted_tuples
from tests.llm.corpus import make_documents_df, edge_case_rows


def plain_spans(text):
    def extract_digits(value):
        return [int(character) for character in value if character.isdigit()]

    def is_luhn_valid(digits):
        return (
            sum(digits[::-2]) + sum(sum(divmod(2 * n, 10)) for n in digits[-2::-2])
        ) % 10 == 0

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda value: 16 <= len(extract_digits(value)) <= 19
            and is_luhn_valid(extract_digits(value)),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value: 8 <= len(extract_digits(value)) <= 15,
        ),
    }
    return [
        (pii_type, *match.span())
        for pii_type, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


def test_base_spans_match_reference_regexes():
    rng = random.Random(0)
    fragments = [
        *"@@..  -+()é🙂a1",
        "b.c",
        "256",
        "007",
        "1.2.3",
        "+358 40",
        "4111 1111 1111 1111",
    ]
    texts = ["".join(rng.choices(fragments, k=14)) for _ in range(20_000)]
    expected = list(map(plain_spans, texts))
    assert {pii_type for spans in expected for pii_type, _, _ in spans} == set(
        PII_TYPES
    )
    assert list(map(base_spans, texts)) == expected


@pytest.mark.parametrize(
    "unit", ["a", "7", "a.", "1 ", "+1", "@", "(", "1.2.3.", " @a.b"]
)
def test_repetitive_input_does_not_cause_catastrophic_backtracking(unit):
    text = unit * 200_000 + ", x@example.org"
    assert ("email", len(text) - 13, len(text)) in [
        mention[:3] for mention in mentions(text)
    ]


ROWS = [
    *((n, f"Please call me on +1 202 555 01{n:02d} today") for n in range(30)),
    # These numbers lack a plus sign, so they are detected by context and then seed a second context.
    *(
        (n, f"Or call me on 202-555-01{n}. Desk line: 202-555-01{n}")
        for n in range(30, 38)
    ),
    (40, "🙂 Desk line: (202) 555 0199."),
    *((n, f"The order 20240{n}77 has left") for n in range(50, 60)),
    *((n, f"Staff badge QX{n}4417 opens it") for n in range(60, 70)),
    *((n, "Seat +1 202 555 0100 is free") for n in range(70, 90)),
    (90, "Seat 12345678 is free"),
    (None, "x@example.org"),
]


def discovered(detections):
    texts = dict(ROWS)
    return {
        row["doc_id"]: (span["kind"], texts[row["doc_id"]][span["start"] : span["end"]])
        for row in detections
        for span in row["spans"]
        if not span["base"]
    }


def test_discovers_identifiers_iteratively_from_seed_contexts(spark):
    docs_df = make_documents_df(spark, ROWS + edge_case_rows())
    seeds_df = create_local_df(
        spark,
        [("badge", f"QX{n}4417") for n in range(60, 69)],
        "kind string, value string",
    )
    detections = to_dicts(find_personal_data(docs_df, seeds_df, min_confidence=0.5))
    first_pass_phones = {n: ("phone", f"202-555-01{n}") for n in range(30, 38)}
    all_badges = {n: ("badge", f"QX{n}4417") for n in range(60, 70)}
    assert (
        discovered(detections)
        == first_pass_phones | {40: ("phone", "(202) 555 0199")} | all_badges
    )
    assert len(detections) == len(ROWS + edge_case_rows())
    assert sum(span["base"] for row in detections for span in row["spans"]) == 51
    assert (
        discovered(to_dicts(find_personal_data(docs_df, iterations=1)))
        == first_pass_phones
    )


def test_masks_only_known_and_discovered_identifiers(spark):
    cases = [
        *((n, text, "Please call me on <phone> today") for n, text in ROWS[:30]),
        (30, "🙂 Or call me on 202-555-0130.", "🙂 Or call me on <phone>."),
        (31, "x@192.0.2.1.example.org via 192.0.2.2", "<email> via <ip>"),
        (31, "Another text under that id", "Another text under that id"),
        *[(None, "x@example.org", "<email>")] * 2,
        *((n, text, text) for n, text in edge_case_rows()),
    ]
    docs_df = make_documents_df(spark, [(n, text) for n, text, _ in cases])
    masked_df = mask_personal_data(docs_df, iterations=1)
    assert masked_df.columns == docs_df.columns
    assert to_sorted_tuples(masked_df, "doc_id", "text", "spans") == sort_rows(
        (n, text, "x") for n, _, text in cases
    )


@pytest.mark.parametrize("operator", [find_personal_data, mask_personal_data])
def test_empty_input_returns_no_rows(spark, operator):
    assert to_sorted_tuples(operator(make_documents_df(spark, []))) == []


def test_report_lists_hashes_and_counts_base_spans(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    texts = dict(
        to_sorted_tuples(queries.read_documents(spark, data_dir), "doc_id", "text")
    )
    report = to_dicts(queries.personal_data(spark, data_dir))
    assert len(report) == len(texts)
    for row in report:
        spans = plain_spans(texts[row["doc_id"]])
        serialized = ",".join(
            f"{pii_type}:{start}:{end}" for pii_type, start, end in spans
        )
        assert (row["spans"], row["base_sha256"]) == (
            serialized,
            hashlib.sha256(serialized.encode()).hexdigest(),
        )
        assert [row[f"n_{pii_type}"] for pii_type in PII_TYPES] == [
            serialized.count(pii_type) for pii_type in PII_TYPES
        ]
