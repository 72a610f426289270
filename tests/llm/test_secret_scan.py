"""Tests for secret scanning. All passwords, keys and addresses in this file are fake."""

import random
import re
from hashlib import sha256

from skillmarket.llm import queries
from skillmarket.llm.secret_scan import find_secrets
from tests.llm.corpus import (
    assert_native_execution,
    assert_columns_preserved,
    make_documents_df,
    load_sample_texts,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, get_physical_plan

FAKE_ACCESS_KEY_ID = "AKIA" + "TEST" * 4
FAKE_SECRET_KEY = "notAReal/Key+0" * 3

# Secret kind -> (regex, capture group to measure, minimum length of that group).
HIGH_CONFIDENCE_RULES = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": ("AKIA[A-Z0-9]+", 0, 20),
    "hex": ("[0-9a-f]+", 0, 24),
}


def strong_findings(text: str | None) -> list[tuple]:
    findings = [
        (kind, *match.span())
        for kind, (pattern, group, min_length) in HIGH_CONFIDENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(findings, key=lambda finding: finding[1])


def scan_texts(spark, texts) -> list[list]:
    return [
        row.secrets
        for row in sorted(find_secrets(make_documents_df(spark, texts)).collect())
    ]


def test_sample_corpus_matches_reference_without_python_udfs(
    spark, corpus_dir, written_plans
):
    def summarize_findings(text):
        findings = strong_findings(text)
        serialized = ",".join(":".join(map(str, finding)) for finding in findings)
        return (
            *(
                sum(finding[0] == kind for finding in findings)
                for kind in HIGH_CONFIDENCE_RULES
            ),
            sha256(serialized.encode()).hexdigest(),
        )

    expected = [
        (doc_id, *summarize_findings(text))
        for doc_id, text in load_sample_texts(corpus_dir).items()
    ]
    report_df = queries.secret_spans(spark, corpus_dir)
    assert_native_execution([get_physical_plan(report_df), *written_plans])
    assert_rows_equal(report_df.drop("spans"), expected)


def test_high_confidence_findings_match_reference_regexes(spark, nothing_is_small):
    rng = random.Random(0)
    fragments = [
        "Token",
        "token:",
        "API_key = '",
        "ſecret=",
        "=",
        " ",
        '"',
        "abc",
        "0123456789ab",
        "🚀",
        "AKIA",
        "Z9" * 8,
    ]
    texts = [
        None,
        "",
        *("".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(400)),
    ]
    texts += [
        "token:token: abcdefg",
        "a" * 200_000,
        f"🚀 {FAKE_ACCESS_KEY_ID} pwd=abc " * 5000,
    ]
    actual = [
        [tuple(s) for s in secrets if s.kind in HIGH_CONFIDENCE_RULES]
        for secrets in scan_texts(spark, texts)
    ]
    assert actual == list(map(strong_findings, texts))


def test_low_confidence_matches_require_nearby_complementary_match_in_same_scope(spark):
    cases = {
        FAKE_SECRET_KEY: [],
        "user=ada at https://db.example/app": [],
        f"pwd=abc {FAKE_SECRET_KEY}": [],
        f"{FAKE_ACCESS_KEY_ID}\n{FAKE_SECRET_KEY}": ["access", "key"],
        f"{FAKE_ACCESS_KEY_ID}\n \n{FAKE_SECRET_KEY}": ["access"],
        f"{FAKE_ACCESS_KEY_ID} {'lowercase' * 5}": ["access"],
        "host=db.example; user=ada; pwd=x!z": ["endpoint", "account", "phrase"],
        "login: ada password: longenough": ["account", "assign"],
        f"https://files.example/{FAKE_SECRET_KEY}": [],
    }
    for indent in range(0, 200, 23):
        cases[f"{' ' * indent}{FAKE_ACCESS_KEY_ID}{' ' * 200}{FAKE_SECRET_KEY}"] = [
            "access",
            "key",
        ]
        cases[f"{' ' * indent}{FAKE_SECRET_KEY}{' ' * 200}{FAKE_ACCESS_KEY_ID}"] = [
            "key",
            "access",
        ]
        cases[f"{' ' * indent}{FAKE_SECRET_KEY}{' ' * 201}{FAKE_ACCESS_KEY_ID}"] = [
            "access"
        ]
    assert (
        dict(
            zip(
                cases,
                (
                    [secret.kind for secret in secrets]
                    for secrets in scan_texts(spark, cases)
                ),
            )
        )
        == cases
    )


def test_handles_edge_case_ids_and_conflicting_columns(spark):
    text = f"ä {FAKE_ACCESS_KEY_ID} {FAKE_ACCESS_KEY_ID} pwd=abc"
    docs = make_documents_df(
        spark, [text, text, text, "nothing", "pwd=abc"], [None, 1, 1, 1, None]
    )
    rows = find_secrets(
        with_conflicting_columns(docs, "secrets", "rule", "found_0")
    ).collect()
    expected = [("access", 2, 22), ("access", 23, 43), ("phrase", 44, 51)]
    assert sorted(row.secrets for row in rows) == [[], [], expected, expected, expected]
    assert_columns_preserved(rows)
    assert scan_texts(spark, []) == []
