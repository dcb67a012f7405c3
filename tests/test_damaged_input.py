"""Fuzz tests: randomly corrupted synthetic text must parse and round-trip as with Python's standard library."""

import json
import random
import re
from datetime import UTC, datetime

from pyspark.sql import functions as F

from labelmill.functions.json_text import parse_strict_json_object
from labelmill.sinks.files import CsvSink, JsonLinesSink
from labelmill.sources.record_files import validate_record_lines, read_lines
from tests.helpers import assert_same_rows, texts
from tests.odd_tables import BAD_LINES, VALID_LINES

FUZZ_FRAGMENTS = [
    *"\"'\\{}[],:0159-+.eETZ /*#\t\r\x00\x1b\xa0📦",
    "\ufeff",
    "null",
    "true",
    "NaN",
    '""',
    "[]",
    "{}",
    "\\u00e9",
]


def generate_corrupted_texts(originals, count):
    rng = random.Random(5)
    for _ in range(count):
        text = rng.choice(originals)
        for _ in range(rng.randint(1, 2)):
            start = rng.randrange(len(text) + 1)
            text = (
                text[:start]
                + rng.choice(["", *FUZZ_FRAGMENTS])
                + text[start + rng.choice([0, 0, 1, 1, 3]) :]
            )
        yield text


def parse_json_object(text):
    try:
        value = json.loads(text, parse_constant=int)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def parse_record_line(line):
    """Return the parsed fields of a record line, or None if the line is invalid."""
    record = {"confidence_score": None} | (parse_json_object(line) or {})
    score, labels, raw_timestamp = (
        record.pop(key, None)
        for key in ("confidence_score", "labels", "categorized_at")
    )
    if (
        record.keys() != {"source_event_id", "raw_value", "model_name"}
        or not isinstance(labels, list)
        or not labels
    ):
        return None
    if not all(
        isinstance(item, str) for item in (*record.values(), *labels, raw_timestamp)
    ):
        return None
    if not all(map(str.strip, record.values())):
        return None
    if score is not None and not (type(score) in (int, float) and 0 <= score <= 1):
        return None
    if not re.fullmatch(
        r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d:[0-5]\d)", raw_timestamp
    ):
        return None
    try:
        timestamp = (
            datetime.fromisoformat(raw_timestamp).astimezone(UTC).replace(tzinfo=None)
        )
    except ValueError:
        return None
    event_id, value, model = (
        record[key].strip() for key in ("source_event_id", "raw_value", "model_name")
    )
    return (
        event_id,
        value,
        [label.strip() for label in labels],
        None if score is None else float(score),
        model,
        timestamp,
    )


def test_strict_json_object_parsing_matches_python(spark):
    originals = [
        '{"a": [1, -2.5e3, {"b": null}], "c\\n": "x", "a": true}',
        "{}",
        '{"k": "v"}',
    ]
    samples = list(generate_corrupted_texts(originals, 6000))
    keys = F.when(
        parse_strict_json_object("text").isNotNull(),
        F.array_distinct(F.json_object_keys("text")),
    )
    expected = [
        (
            text,
            None if parse_json_object(text) is None else list(parse_json_object(text)),
        )
        for text in samples
    ]
    assert_same_rows(texts(spark, *samples).select("text", keys).collect(), expected)


def test_record_file_parsing_matches_python(spark, tmp_path):
    lines = [
        line
        for line in generate_corrupted_texts(VALID_LINES * 5 + BAD_LINES, 12_000)
        if line.strip()
    ]
    JsonLinesSink(str(tmp_path)).load_lines(texts(spark, *lines))
    expected = [
        (
            (True, *parse_record_line(line), None)
            if parse_record_line(line)
            else (False, *[None] * 6, line)
        )
        for line in lines
    ]

    assert 300 < sum(row[0] for row in expected) < 3000
    assert_same_rows(
        validate_record_lines(read_lines(spark, str(tmp_path))).collect(), expected
    )


def test_csv_and_json_lines_round_trip_arbitrary_text(spark, tmp_path):
    samples = filter(
        None, generate_corrupted_texts(["a", '"', "x\r\ny", "\n", "a,b"], 4000)
    )
    df = texts(spark, *samples).withColumn("again", F.col("text"))
    for sink in (CsvSink(str(tmp_path / "csv")), JsonLinesSink(str(tmp_path / "json"))):
        sink.load(df)
        assert_same_rows(sink.read(spark, df.schema).collect(), df.collect())
