"""Test secret detection against Python regexes, and the randomness tests under their null hypothesis.

All credentials in this module are fake.
"""

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from labelmill.llm.queries import secret_findings
from labelmill.llm.randomness import ALPHABETS, run_randomness_tests, infer_alphabet
from labelmill.llm.secret_scan import redact_secrets, scan_secrets
from tests.helpers import physical_plan
from tests.llm.corpus import collect_by_id, documents

FRAGMENTS = (
    *(
        "password",
        "PassWd",
        "token",
        "api_key",
        "APIKEY",
        "secret",
        "toKen",
        "=",
        ":",
        " ",
        " = ",
        '"',
        "'",
        "\n",
    ),
    *(
        "AKIA",
        "AKIA0123456789ABCDE",
        "F",
        "0123456789ab",
        "abcdefabcde",
        "abc",
        "x.y-z",
        "😀",
        "é",
    ),
)
NON_SECRET_TEXTS = (
    "internationalization_and_localization",
    "AbstractSingletonProxyFactoryBean",
    "Donaudampfschifffahrtsgesellschaft",
    "UNCHARACTERISTICALLYLOUD",
    "com/en/articles/how-to-bake-bread",
    "123456789012345678901",
    "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "A0A0A0A0A0A0A0A0A0A0A0A0",
)


def find_regex_spans(text):
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    matches_by_kind = (
        (
            "assign",
            [
                match
                for match in re.finditer(assignment_pattern, text, re.I | re.A)
                if len(match[2]) >= 6
            ],
        ),
        (
            "access",
            [
                match
                for match in re.finditer("AKIA[A-Z0-9]+", text)
                if len(match[0]) >= 20
            ],
        ),
        (
            "hex",
            [match for match in re.finditer("[0-9a-f]+", text) if len(match[0]) >= 24],
        ),
    )
    return sorted(
        (
            (kind, *match.span())
            for kind, matches in matches_by_kind
            for match in matches
        ),
        key=lambda span: span[1],
    )


def random_tokens(alphabet, length, n):
    rng = random.Random(length)
    return ["".join(rng.choices(alphabet, k=length)) for _ in range(n)]


def test_pattern_findings_match_python_regex(spark, tmp_path):
    rng = random.Random(0)
    texts = [
        None,
        "",
        "token=token : abcdefg",
        *("".join(rng.choices(FRAGMENTS, k=120)) for _ in range(300)),
    ]
    documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    rows = secret_findings(spark, str(tmp_path)).collect()
    for row in rows:
        spans = find_regex_spans(texts[row.doc_id] or "")
        expected = [f"{kind}:{start}:{end}" for kind, start, end in spans]
        assert (
            row.base_sha256 == hashlib.sha256(",".join(expected).encode()).hexdigest()
        )
        assert [
            span
            for span in row.spans.split(",")
            if span and not span.startswith("random")
        ] == expected
        assert row[1:4] == tuple(
            sum(span[0] == kind for span in spans)
            for kind in ("assign", "access", "hex")
        )
    assert all(
        sum(row[column] for row in rows) > 30
        for column in ("n_assign", "n_access", "n_hex")
    )


@pytest.mark.parametrize(
    "encoding", ["upper_hex", "base32", "base36", "base62", "base64"]
)
def test_detects_random_tokens_in_each_encoding(spark, encoding):
    tokens = random_tokens(ALPHABETS[encoding], 40, 300)
    rows = scan_secrets(documents(spark, [f"é {token}." for token in tokens])).collect()
    assert sum(("random", 2, 42) in row.secrets for row in rows) >= 0.97 * len(tokens)


def test_ignores_long_non_secret_tokens_alone_and_next_to_key(spark):
    key = "q7Zp0LxV3mT9aRk2Wc8YhN5uBf1E"
    rows_by_id = collect_by_id(
        scan_secrets(
            documents(spark, [f"{key} {' '.join(NON_SECRET_TEXTS)}", *NON_SECRET_TEXTS])
        )
    )
    assert rows_by_id.pop(0).secrets == [("random", 0, len(key))]
    assert [row.text for row in rows_by_id.values() if row.secrets] == []


def test_rejection_rate_on_random_tokens_matches_significance_level(spark):
    results = (
        documents(spark, random_tokens(ALPHABETS["hex"], 160, 1000))
        .select(run_randomness_tests(F.col("text")))
        .collect()
    )
    for test_name in ("symbols", "classes", "runs", "serial"):
        assert (
            0.06 < sum(row[0][test_name] < 0.1 for row in results) / len(results) < 0.14
        ), test_name


def test_detects_ordered_sequence_with_uniform_symbol_frequencies(spark):
    p_values = (
        documents(spark, [ALPHABETS["base62"]])
        .select(run_randomness_tests(F.col("text")))
        .first()[0]
    )
    assert (
        min(p_values.symbols, p_values.classes) > 0.9
        and max(p_values.runs, p_values.serial) < 1e-6
    )


def test_infers_narrowest_alphabet(spark):
    expected = {
        "0f3a": "hex",
        "0F3A": "upper_hex",
        "MZ2W": "base32",
        "z9": "base36",
        "word": "base62",
        "a/": "base64",
    }
    actual = (
        documents(spark, list(expected))
        .select("text", infer_alphabet(F.col("text")))
        .collect()
    )
    assert dict(actual) == {token: ALPHABETS[name] for token, name in expected.items()}


def test_redaction_merges_overlapping_findings_without_python_udf_or_shuffle(spark):
    texts = [
        f'😀 token = "{"3fa9" * 10}" and AKIA{"X7" * 8}',
        "passwd:hunter22",
        "nothing here",
        None,
    ]
    redacted_df = redact_secrets(scan_secrets(documents(spark, texts)))
    assert [row.text for row in redacted_df.collect()] == [
        '😀 [SECRET]" and [SECRET]',
        "[SECRET]",
        "nothing here",
        None,
    ]
    assert not re.search("Python|Arrow|Exchange", physical_plan(redacted_df))


def test_redacts_document_with_many_findings(spark):
    redacted_row = redact_secrets(
        scan_secrets(documents(spark, ["é token=abcdef " * 20_000]))
    ).first()
    assert redacted_row.text == "é [SECRET] " * 20_000
