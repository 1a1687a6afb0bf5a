"""Test strong findings against reference regexes and weak-match pairing against all-pairs comparison.

All credentials in this module are fake.
"""

import random
import re

import pytest

from outlay.llm.secrets import find_secrets, redact_secrets
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    with_conflicting_columns,
)

ACCESS_ID = "AKIA" + "MADEUP00" * 2
OPAQUE_SECRET = "madeUp0/Secret+ForTheTests12345MadeUpOnly"
HEX = "0123456789abcdef" * 2


def collect_secrets(spark, texts, **kwargs):
    rows = find_secrets(documents(spark, list(enumerate(texts))), **kwargs).collect()
    return [row.secrets for row in sorted(rows)]


def test_strong_findings_are_leftmost_matches_per_kind(spark):
    rng = random.Random(13)
    fragments = [
        *" \n=:\"'é😀ſK",
        "token",
        "PassWd",
        "API_KEY",
        "secret",
        "=",
        "abc",
        "x" * 8,
    ]
    fragments += [ACCESS_ID, "AKIA", "Z" * 11, HEX, HEX[:31], "password = ", 'Token":']
    texts = ["".join(rng.choices(fragments, k=rng.randrange(14))) for _ in range(3000)]
    texts += [
        *EDGE_CASE_TEXTS,
        f"é token={HEX} " * 5000,
        f"{random_text(rng, 50_000)} {'a' * 300_000}",
    ]
    actual = [
        [f[:3] for f in secrets if f.strong]
        for secrets in collect_secrets(spark, texts)
    ]
    assert actual == list(map(brute_force.strong_secrets, texts))


def test_weak_match_requires_complementary_match(spark):
    cases = {
        OPAQUE_SECRET: [],
        f"{ACCESS_ID} {OPAQUE_SECRET}": ["access", "opaque"],
        f"{OPAQUE_SECRET}\n{ACCESS_ID}": ["opaque", "access"],
        f"{ACCESS_ID}\n\n{OPAQUE_SECRET}": ["access"],
        f"{ACCESS_ID}\n[other]\n{OPAQUE_SECRET}": ["access"],
        f"{ACCESS_ID} {'far ' * 100}{OPAQUE_SECRET}": ["access"],
        f"{HEX} {OPAQUE_SECRET}": ["hex"],
        "pwd=tulip": [],
        "user=ann host=db.example.com": [],
        "Server=db.example.com;UID=ann;PWD=tulip;": ["host", "login", "passphrase"],
        "user: ann\npassword: longenough": ["login", "assign"],
        "user: ann\npassword: longenough#tail": ["login", "assign", "passphrase"],
        "postgres://ann:tulip@db.example.com:5432/sales": ["url", "userinfo"],
        f"see https://example.com/{OPAQUE_SECRET} for more": [],
    }
    kinds = [
        [finding.kind for finding in secrets]
        for secrets in collect_secrets(spark, list(cases))
    ]
    assert dict(zip(cases, kinds)) == cases


def test_paired_findings_match_brute_force(spark):
    rng, max_distance = random.Random(14), 40
    fragments = ["user=ann ", "pwd=tulip ", "\n\n", *["word "] * 9, "é "]
    texts = ["".join(rng.choices(fragments, k=80)) for _ in range(150)]

    def find_paired_offsets(text):
        matches = [(match.start(), match[0]) for match in re.finditer("user|pwd", text)]
        return [
            start
            for start, kind in matches
            if any(
                kind != other_kind
                and abs(start - other_start) <= max_distance
                and "\n" not in text[slice(*bounds)]
                for other_start, other_kind in matches
                for bounds in [sorted((start, other_start))]
            )
        ]

    offsets = [
        [f.start for f in secrets]
        for secrets in collect_secrets(spark, texts, reach=max_distance)
    ]
    assert offsets == list(map(find_paired_offsets, texts))


def test_redacts_each_secret_once_and_preserves_other_content(spark):
    cases = {
        f'é😀 token = "{HEX}" end': 'é😀 token = "#" end',
        f"{ACCESS_ID} {OPAQUE_SECRET}": "# #",
        f"secret=x{HEX}y{ACCESS_ID}.z, then": "secret=#, then",
        "user=ann pwd=tulip": "user=ann pwd=#",
        "pwd=tulip": "pwd=tulip",
        f"\ufeff{HEX}\ufeff😀{HEX}\ufffe\x00": "\ufeff#\ufeff😀#\ufffe\x00",
        f"{HEX} " * 3000: "# " * 3000,
        **dict(zip(EDGE_CASE_TEXTS, EDGE_CASE_TEXTS)),
    }
    rows = [(doc_id, text) for text in cases for doc_id in (None, 1, 1)]
    docs_df = with_conflicting_columns(
        documents(spark, rows).selectExpr("*", "text AS before")
    )
    redacted_df = redact_secrets(docs_df, placeholder="#")
    assert redacted_df.columns == docs_df.columns
    pairs = redacted_df.select("before", "text").collect()
    assert len(pairs) == len(rows) and set(pairs) == set(cases.items())


def test_redacts_secrets_at_any_offset(spark):
    texts = [f"{'😀' * n}{HEX}{'é\r\n' * n}|{HEX}{'x' * (n % 3)}" for n in range(600)]
    redacted_df = redact_secrets(
        documents(spark, list(enumerate(texts))), placeholder="#"
    )
    assert [row.text for row in sorted(redacted_df.collect())] == [
        t.replace(HEX, "#") for t in texts
    ]


@pytest.mark.parametrize("operator", [find_secrets, redact_secrets])
def test_plan_has_no_python_udfs_or_cross_joins(spark, sample_dir, operator):
    result_df = operator(spark.read.parquet(f"{sample_dir}/documents.parquet"))
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Python|Pandas|Arrow|Cartesian|NestedLoop", plan)
