"""Tests for PII and secret detection. All addresses, numbers and keys are synthetic."""

import hashlib
import random
import re
import string

import pyarrow.compute as pc
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from orebook.llm import queries
from orebook.llm.deobfuscation import OBFUSCATION_PREFILTER, DeobfuscatedText
from orebook.llm.personal_data import find_personal_data
from orebook.llm.secret_scan import find_secrets
from tests.llm.corpus import column_by_id, documents, read_table_rows
from tests.support.compare import assert_rows_equal


def digits(match):
    return [int(digit) for digit in re.findall("[0-9]", match[0])]


def passes_luhn(match):
    doubled = "".join(
        str(digit * (1 + i % 2)) for i, digit in enumerate(digits(match)[::-1])
    )
    return sum(map(int, doubled)) % 10 == 0


PII_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda m: max(map(int, m[0].split("."))) <= 255),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda m: 14 <= len(digits(m)) <= 19 and passes_luhn(m),
    ),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda m: 10 <= len(digits(m)) <= 15),
}
SECRET_RULES = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        lambda m: len(m[2]) >= 6,
    ),
    "access": (r"AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 20),
    "hex": (r"[0-9a-f]+", lambda m: len(m[0]) >= 24),
}
PII_FRAGMENTS = [
    *"@. -+(aé\n01😀",
    "a.b",
    "x@y.z",
    "1.2",
    "256",
    "4111 1111",
    "+1 555",
    "0000000",
]
SECRET_FRAGMENTS = [
    *"=: \"'é😀",
    "TOKEN",
    "apikey",
    "ſecret",
    "AKIA",
    "Q7Q7Q7Q7",
    "0a1b2c3d4e5f",
    "x.",
]
OBFUSCATION_FRAGMENTS = [
    *"@. _-1é",
    " at ",
    " dot ",
    *"[at] (.) jo j.o a.org two un plus".split(),
]

OBFUSCATED_CASES = [
    ("email", "jo [at] example [dot] org"),
    ("email", "jo(at)example.org"),
    ("email", "jo dot doe AT mail DOT example DOT org"),
    ("email", "jo.81 at mail7.example.org"),
    ("email", "jo @ example . org"),
    ("email", "jо＠ехample．org"),
    ("email", "j\u200bo@exam\xadple.org"),
    ("ip", "192[.]0[.]2[.]17"),
    ("ip", "one nine two dot zero dot two dot one"),
    ("ip", "１９２.０.２.１"),
    ("card", "four one one one 1111 1111 1111"),
    ("card", "vier " + "eins " * 14 + "eins"),
    ("card", "4111\xa01111\u20111111 ١١١١"),
    ("phone", "plus one five five five, five five five, zero one oh one"),
    ("phone", "+33 un deux trois quatre cinq six sept huit neuf"),
]


def reference_regex_spans(rules, text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match)
    ]
    return sorted(spans, key=lambda span: span[1])


def scan_texts(spark, scan, texts):
    spans_by_doc = column_by_id(scan(documents(spark, texts)), "spans")
    return [
        [(span.kind, text[span.start : span.end]) for span in spans]
        for text, spans in zip(texts, spans_by_doc, strict=True)
    ]


@pytest.mark.parametrize(
    ("query", "rules"),
    [(queries.personal_data_spans, PII_RULES), (queries.secret_spans, SECRET_RULES)],
)
def test_span_query_matches_regex_reference(spark, data_dir, query, rules):
    expected = []
    for doc in read_table_rows(data_dir, "documents"):
        spans = reference_regex_spans(rules, doc["text"])
        counts = [sum(span[0] == kind for span in spans) for kind in rules]
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        digest = hashlib.sha256(serialized_spans.encode()).hexdigest()
        expected.append((doc["doc_id"], *counts, digest, serialized_spans))
    assert_rows_equal(query(spark, data_dir), expected)


@pytest.mark.parametrize(
    ("scan", "rules", "pieces"),
    [
        (find_personal_data, PII_RULES, PII_FRAGMENTS),
        (find_secrets, SECRET_RULES, SECRET_FRAGMENTS),
    ],
)
def test_base_spans_match_regex_reference_on_random_texts(spark, scan, rules, pieces):
    rng = random.Random(4)
    texts = [None, "", *("".join(rng.choices(pieces, k=30)) for _ in range(20_000))]
    spans_by_doc = column_by_id(scan(documents(spark, texts)), "spans")
    base_spans = [
        [tuple(span)[:3] for span in spans if span.is_base] for spans in spans_by_doc
    ]
    assert base_spans == [reference_regex_spans(rules, text) for text in texts]
    assert {span[0] for spans in base_spans for span in spans} == set(rules)


def test_detects_obfuscated_pii_at_source_offsets(spark):
    texts = [
        f"😀 Two\u200b things (at) once: {pii}; thanks." for _, pii in OBFUSCATED_CASES
    ]
    assert scan_texts(spark, find_personal_data, texts) == [
        [case] for case in OBFUSCATED_CASES
    ]


def test_ordinary_text_is_not_flagged_as_pii(spark):
    texts = [
        "Look at example.org, which was at that point it seems down.",
        "One or two of the nine came at five. Plus three more.",
        "C'est un 4111111111111112 et un autre.",
        "Сегодня хорошая погода.",
    ]
    assert scan_texts(spark, find_personal_data, texts) == [[]] * len(texts)


@settings(max_examples=1000, deadline=None)
@given(st.lists(st.sampled_from(OBFUSCATION_FRAGMENTS)).map("".join))
def test_prefilter_has_no_false_negatives_and_offsets_are_monotonic(source):
    deobfuscated = DeobfuscatedText(source)
    assert (
        deobfuscated.text == source
        or pc.match_substring_regex(source, OBFUSCATION_PREFILTER).as_py()
    )
    source_spans = [
        deobfuscated.source_span(i, i + 1) for i in range(len(deobfuscated.text))
    ]
    assert source_spans == sorted(source_spans)
    assert all(0 <= start < end <= len(source) for start, end in source_spans)


def test_scans_long_repetitive_texts_in_linear_time(spark):
    runs = [unit * 300_000 for unit in ("z", "7", " ", "z.", "z@", "z-")]
    pii_spans = scan_texts(
        spark, find_personal_data, [f"{run}; jo(at)example.org" for run in runs]
    )
    assert pii_spans == [[("email", "jo(at)example.org")]] * len(runs)
    secret_spans = scan_texts(
        spark, find_secrets, [f"{run}; token=abc123" for run in runs]
    )
    assert [spans[-1] for spans in secret_spans] == [("assign", "token=abc123")] * len(
        runs
    )


def test_detects_random_keys(spark):
    rng = random.Random(5)
    alphabet = string.ascii_letters + string.digits
    keys = ["".join(rng.choices(alphabet, k=rng.randint(20, 48))) for _ in range(500)]
    spans_by_doc = scan_texts(
        spark, find_secrets, [f"é use {key} here" for key in keys]
    )
    assert (
        sum(
            spans == [("random", key)]
            for spans, key in zip(spans_by_doc, keys, strict=True)
        )
        >= 490
    )


def test_digests_and_identifiers_are_not_flagged_as_secrets(spark):
    non_secrets = [
        "123e4567-e89b-42d3-a456-426614174000",
        "01ARZ3NDEKTSV4RRFFQ69G5FAV",
        hashlib.sha1(b"x").hexdigest().upper(),
        "sha256-47DEQpj8HBSa+/TImW+5JCeuQeRkm5NMpJWZG3hSuFU=",
        "parseHttpResponseHeaders2",
        "MAX_RETRY_COUNT_PER_HOST",
        "docs/2024/getting-started",
        "2024-01-02T03-04-05Z",
        "Donaudampfschifffahrtsgesellschaft",
        "-" * 40,
    ]
    assert scan_texts(spark, find_secrets, non_secrets) == [[]] * len(non_secrets)
