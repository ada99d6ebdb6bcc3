"""Tests for the secret scanner against Python regular expressions. All credentials and hosts here are fake."""

import re
from random import Random

import pytest

from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    check_passthrough_and_collect,
)
from tests.support import to_multiset, executed_plan
from tillbook.llm.secret_scan import find_secrets, redact_secrets

ACCESS = "AKIA" + "TEST" * 4
KEY = "madeUp1/" * 5
HEX = "0123456789abcdef" * 2
ASSIGNMENT_PATTERN = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""


def find_standalone_spans(text: str | None) -> list[tuple[str, int, int]]:
    """Return the spans that are reported without a linked finding, sorted by start offset."""
    text = text or ""
    spans = [
        ("assign", *m.span())
        for m in re.finditer(ASSIGNMENT_PATTERN, text, re.I | re.A)
        if len(m[2]) >= 6
    ]
    spans += [
        ("access", *m.span())
        for m in re.finditer("AKIA[A-Z0-9]+", text)
        if len(m[0]) >= 20
    ]
    spans += [
        ("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24
    ]
    return sorted(spans, key=lambda span: span[1])


def test_standalone_findings_match_regex_reference(spark):
    rng = Random(4)
    fragments = [*" :=\"'\n\n😀éſK", "token", "PassWord", "API_key", "secret=", "abcde"]
    fragments += ["AKIA", "A1" * 8, HEX[:12], HEX, ACCESS]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 40))) for _ in range(600)]
    texts += [
        "token: token: abcdefgh",
        "ſecret=abcdefg",
        ACCESS[:-1],
        HEX[:23],
        f"é token={HEX} {ACCESS}\n" * 3000,
    ]
    rows = [*enumerate(texts), (0, texts[0]), (None, ACCESS), *make_edge_case_rows()]
    result_df = find_secrets(documents(spark, rows))
    actual = [
        (
            doc_id,
            text,
            [
                tuple(span[:3])
                for span in spans
                if span.kind in ("assign", "access", "hex")
            ],
        )
        for doc_id, text, spans in check_passthrough_and_collect(result_df, "secrets")
    ]
    assert to_multiset(actual) == to_multiset(
        (doc_id, text, find_standalone_spans(text)) for doc_id, text in rows
    )
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop", executed_plan(result_df)
    )


def test_weak_matches_require_nearby_linked_finding(spark):
    cases = {
        KEY: [],
        "user=alice and host=db.example.org": [],
        "pwd=x9! pin=1234": [],
        f"{ACCESS} {KEY}": [("access", True), ("key", True)],
        f"{ACCESS}{' ' * 200}{KEY}": [("access", True), ("key", True)],
        f"{ACCESS}{' ' * 201}{KEY}": [("access", False)],
        f"{ACCESS}\n\n{KEY}": [("access", False)],
        "[one]\nuser=alice\n[two]\npwd=x9!": [],
        "[one]\nuser=alice\npwd=x9!\nhost=db.example.org": [
            ("user", True),
            ("short_secret", True),
            ("host", True),
        ],
        "postgres://alice:x9!@db.example.org/shop": [
            ("url", True),
            ("url_login", True),
        ],
        f"see https://example.org/{KEY}": [],
    }
    actual = check_passthrough_and_collect(
        find_secrets(documents(spark, enumerate(cases))), "secrets"
    )
    assert {
        text: [(span.kind, span.linked) for span in spans] for _, text, spans in actual
    } == cases


@pytest.mark.parametrize("mask", ["[REDACTED]", ""])
def test_redaction_masks_overlapping_findings_once(spark, mask):
    cases = {
        f'é😀 token = "{HEX}" ü': f'é😀 {mask}" ü',
        f"{ACCESS} {KEY}": f"{mask} {mask}",
        KEY: KEY,
    }
    actual = check_passthrough_and_collect(
        redact_secrets(
            documents(spark, [*enumerate(cases), *make_edge_case_rows()]), mask
        )
    )
    assert to_multiset(actual) == to_multiset(
        [*enumerate(cases.values()), *make_edge_case_rows()]
    )
