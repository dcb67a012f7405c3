"""Tests that column expressions match Python's string, JSON and datetime behavior."""

import json
import random
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from labelmill.categorizers.rules import RuleCategorizer
from labelmill.errors import SettingsError
from labelmill.functions import text
from labelmill.functions.encoding import (
    CSV_ENCODING,
    LOAD_ENCODING,
    PREVIEW_ENCODING,
    to_json_safe,
)
from labelmill.functions.json_text import to_json_text, parse_strict_json_object
from labelmill.functions.labels import labels_by_rule
from labelmill.functions.names import normalize_key, normalize_name
from labelmill.functions.times import parse_zoned_time
from tests.helpers import collect_tuples
from tests.odd_tables import TEXTS


def make_edge_case_texts():
    parts = [
        *map(chr, range(0x22)),
        *text.WHITE_SPACE,
        *'"\\,:[]{}é📦',
        "\u200b",
        "u001B",
        "null",
        "dan",
        " DAN ",
        "7",
    ]
    rng = random.Random(1)
    return TEXTS[1:] + [
        "".join(rng.choices(parts, k=rng.randrange(12))) for _ in range(1500)
    ]


def evaluate(spark, expression, texts):
    df = spark.createDataFrame([(value,) for value in texts], "text string")
    return [result for (result,) in df.select(expression(F.col("text"))).collect()]


@pytest.mark.parametrize(
    ("expression", "expected"),
    [
        (text.strip, str.strip),
        (text.words, str.split),
        (text.text_form, lambda value: " ".join(value.lower().split())),
        (normalize_key, normalize_name),
        (labels_by_rule, RuleCategorizer.labels),
        (
            lambda col: to_json_text(
                F.struct(F.array(col, F.lit(None), col).alias("a: b"))
            ),
            lambda value: json.dumps(
                {"a: b": [value, None, value]}, ensure_ascii=False
            ),
        ),
    ],
)
def test_expression_matches_python_reference(spark, expression, expected):
    texts = make_edge_case_texts()
    assert evaluate(spark, expression, texts) == [expected(value) for value in texts]


def test_to_json_text_handles_long_string_with_many_escapes(spark):
    long_text = '\\", \x1b' * 200_000
    assert evaluate(spark, lambda col: to_json_text(F.array(col)), [long_text]) == [
        json.dumps([long_text])
    ]


@pytest.mark.parametrize(
    ("name", "key"),
    [
        (" Nomor Paket ", "nomor_paket"),
        ("Nilai--(Rp)", "nilai_rp"),
        ("2025 total", "col_2025_total"),
        ("?", "column"),
    ],
)
def test_normalize_name_returns_api_field_name_and_is_idempotent(name, key):
    assert normalize_name(name) == key == normalize_name(key)


def test_is_uuid_requires_full_match_of_versions_1_to_5(spark):
    valid_uuid = "3f2504e0-4f89-41d3-9a0c-0305e82c3301"
    texts = [
        valid_uuid,
        f"\xa0{valid_uuid.upper()}\n",
        valid_uuid.replace("-41", "-71"),
        valid_uuid.replace("-9a", "-ca"),
        f"{{{valid_uuid}}}",
    ]
    assert evaluate(spark, text.is_uuid, texts) == [True, True, False, False, False]


def test_specification_extracts_numbers_with_units(spark):
    texts = ["laptop 16 gb", "laptop 16gb", "laptop 16 tb", "laptop"]
    assert evaluate(spark, text.specification, texts) == [
        ["16gb"],
        ["16gb"],
        ["16tb"],
        [],
    ]


def test_strict_json_rejects_invalid_objects_and_trailing_content(spark):
    valid = ["{}", ' {"a": [1, {"b": null}], "a": 2, "_seal": 1}\r\n']
    invalid = [
        None,
        "",
        "null",
        "[]",
        '{"a": 1},',
        '{}, {"_seal": 0}]',
        "{} {}",
        '{"a": 01}',
        '{"a": "\t"}',
        '{"a": 1,}',
    ]
    is_parsed = evaluate(
        spark, lambda col: parse_strict_json_object(col).isNotNull(), valid + invalid
    )
    assert is_parsed == [True] * len(valid) + [False] * len(invalid)


def test_parse_zoned_time_converts_to_utc(spark):
    valid = [
        "2025-03-09T02:30:00Z",
        "2025-01-01T00:00:00.25+23:59",
        "2024-02-29T23:59:59.000001-00:30",
    ]
    invalid = [
        "2025-02-29T00:00:00Z",
        "2025-01-01T00:00:60Z",
        "2025-01-01T00:00:00+24:00",
        "2025-01-01T00:00:00Z\n",
        None,
    ]
    expected = [
        datetime.fromisoformat(value).astimezone(UTC).replace(tzinfo=None)
        for value in valid
    ]
    assert evaluate(spark, parse_zoned_time, valid + invalid) == expected + [
        None
    ] * len(invalid)


@pytest.mark.parametrize(
    ("encoding", "amount", "local", "instant"),
    [
        (LOAD_ENCODING, 1200.5, "2025-03-09T02:30:00.120000", "2025-03-09T02:30:00Z"),
        (
            CSV_ENCODING,
            "1200.50",
            "2025-03-09T02:30:00.120000",
            "2025-03-09T02:30:00+00:00",
        ),
        (
            PREVIEW_ENCODING,
            "1200.50",
            "2025-03-09 02:30:00.120000",
            "2025-03-09 02:30:00+00:00",
        ),
    ],
)
def test_encodes_nested_values_and_ignores_session_time_zone(
    spark, set_conf, encoding, amount, local, instant
):
    set_conf("spark.sql.session.timeZone", "America/New_York")
    timestamp = datetime(2025, 3, 9, 2, 30)
    nested = {date(2025, 1, 2): [(Decimal("1200.50"),), None]}
    rows = [
        (nested, timestamp.replace(microsecond=120000), timestamp.replace(tzinfo=UTC)),
        (None, None, None),
    ]
    schema = "`a.b` map<date, array<struct<`c.d`: decimal(18, 2)>>>, local timestamp_ntz, instant timestamp"
    encoded_df = to_json_safe(spark.createDataFrame(rows, schema), encoding)
    assert encoded_df.columns == ["a.b", "local", "instant"]
    assert collect_tuples(encoded_df) == [
        ({"2025-01-02": [(amount,), None]}, local, instant),
        (None, None, None),
    ]


@pytest.mark.parametrize(
    ("value", "kind"),
    [([b"\xff"], "array<binary>"), (timedelta(days=1), "interval day to second")],
)
def test_non_json_types_are_rejected_for_load_but_allowed_in_preview(
    spark, value, kind
):
    df = spark.createDataFrame([(value,)], f"scan {kind}")
    with pytest.raises(SettingsError, match="'scan'"):
        to_json_safe(df)
    assert to_json_safe(df, PREVIEW_ENCODING).first().scan
