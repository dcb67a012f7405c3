"""Small tables of edge-case rows. All data is synthetic, including the malformed JSON and the model replies."""

import itertools
import json
from datetime import date, datetime, timedelta
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq

SKEWED_VALUE = "Belanja kertas dan tinta"
LONG_WORDS = "satu dua tiga empat lima enam tujuh delapan sembilan sepuluh meja kursi papan lemari rak laci pintu"
TEXTS = [
    None,
    "",
    " \t\r\n",
    "\u3000\xa0\x1c\x85",
    "\u200b",
    "\ufeffpipa",
    "dan",
    "DAN dan Dan",
    "dan pipa air dan dan dandang dan",
    "pipa air 2 inci",
    "\u2003Pipa  air\t2 INCI\xa0",
    "pipa air 2 inc",
    "pipa air 2 in",
    "pipa air 3 inci",
    "pipa air 23 inci",
    "pipa ari 2 inci",
    "sewa pipa air minum dan pompa air",
    'kutip " koma, garis \\ akhir\\',
    "baris\r\nbaru\rlagi\nakhir",
    "kendali \x1b\x0b\x00\x7f \\u001B \u2028 akhir",
    "null",
    "#komentar",
    "kiriman 📦",
    "kiriman 📮",
    "\uffee",
    "📦",
    "kafé",
    "kafe\u0301",
    "a",
    "b",
    "3F2504E0-4F89-41D3-9A0C-0305E82C3301 ",
    LONG_WORDS + " jendela",
    "sedang " * 40,
    "panjang sekali " * 150,
    "panjang sekali " * 149 + "panjang sekal",
    "x" * 2001,
]
LABEL_LISTS = [
    ["Pipa Air"],
    ["Pipa Air 2 inci", "Pipa Air", "Bangunan", "Pipa Air"],
    [],
    [None],
    ["", None, " "],
    [" pipa lama ", "Pipa Kuno", "Putar A", "Yatim"],
    ["Lingkar A", "Lingkar B", "Anak Lingkar"],
    ["Lingkar B", "Lingkar A"],
    ['Pipa 3"', "Blok A\\B", "Aneka\t\x1bBarang 📦"],
    ["Pompa Air", "Mesin", "Bangunan"],
]


def _make_reply(*mappings, **overrides):
    items = [
        {"raw_value": item[0], "labels": item[1]} if isinstance(item, tuple) else item
        for item in mappings
    ]
    return json.dumps({"column_description": " Barang ", "mappings": items} | overrides)


_A = ("a", ["Satu"])
_B = ("b", [" Dua ", "", "Dua"])
_WORDY = ("b", ["satu dua tiga\xa0empat lima enam"])
#: Replies to a request for 'a' and 'b', each paired with its expected verdict.
REPLIES = [
    (_make_reply(_A, _B), "ok"),
    (
        " \n"
        + _make_reply(
            _B, ("\u3000a ", ["satu dua tiga empat lima"]), ("c", ["Tiga"]), note=1
        )
        + "\t",
        "ok",
    ),
    (_make_reply(_A, _B).replace('{"raw_value"', '{"labels": 7, "raw_value"'), "ok"),
    (None, "empty"),
    (" \xa0", "empty"),
    (f"```json\n{_make_reply(_A, _B)}\n```", "not_json"),
    (_make_reply(_A, _B).replace('"', "'"), "not_json"),
    (_make_reply(_A, _B) + " Semoga membantu.", "not_json"),
    (_make_reply(_A, _B) + "\xa0", "not_json"),
    (_make_reply(_A, _B)[:-9], "not_json"),
    (_make_reply(_A, _B, score=float("nan")), "not_json"),
    (_make_reply(_A, _B)[:-1] + ",}", "not_json"),
    (f"[{_make_reply(_A, _B)}]", "not_object"),
    ("null", "not_object"),
    (_make_reply(_A, _WORDY, column_description=" "), "no_description"),
    (_make_reply(_A, _B, column_description=7), "no_description"),
    (_make_reply(), "no_mappings"),
    (_make_reply(mappings={"a": ["Satu"]}), "no_mappings"),
    (_make_reply("a", _WORDY), "bad_mapping"),
    (_make_reply(_A, ("b", [])), "bad_mapping"),
    (_make_reply(_A, ("b", "Dua")), "bad_mapping"),
    (_make_reply(_A, ("b", [2, None, *_WORDY[1]])), "bad_mapping"),
    (_make_reply(_A, (7, ["Tujuh"]), (" ", ["Kosong"])), "bad_mapping"),
    (_make_reply(_A, {"raw_value": "b", "labels": ["Dua"], "why": "?"}), "bad_mapping"),
    (_make_reply(_WORDY, "a"), "long_label"),
    (_make_reply(_A, (" a", ["Lagi"]), _WORDY), "repeated_value"),
    (_make_reply(_A, ("B", ["Dua"]), ("c", ["Tiga"])), "missing_value"),
]


def _make_record_line(**overrides):
    record = {
        "source_event_id": "7",
        "raw_value": " pipa ",
        "labels": [" Pipa ", ""],
        "confidence_score": 0.5,
        "model_name": "m",
        "categorized_at": "2025-03-04T23:05:04Z",
    }
    return json.dumps(
        {key: value for key, value in (record | overrides).items() if value is not ...},
        ensure_ascii=False,
    )


VALID_LINES = [
    _make_record_line(),
    _make_record_line(
        raw_value="sama saat", categorized_at="2025-03-05T06:05:04+07:00"
    ),
    _make_record_line(
        raw_value="lebih tua", categorized_at="2025-03-05T06:05:03.5+07:00"
    ),
    _make_record_line(
        source_event_id=" 10",
        confidence_score=...,
        categorized_at="2024-02-29T00:00:00.000001-00:30",
    ),
    _make_record_line(
        source_event_id="9", confidence_score=None, raw_value='📦 \u2028 "\x1b"'
    ),
    "\t" + _make_record_line(source_event_id="8", confidence_score=1) + " \r",
    '{"labels": 3, ' + _make_record_line(source_event_id="6")[1:],
]
BAD_LINES = [
    _make_record_line()[:-5],
    _make_record_line() + _make_record_line(),
    _make_record_line() + "]",
    _make_record_line() + "," + _make_record_line(),
    _make_record_line().replace('"', "'"),
    f"[{_make_record_line()}]",
    "null",
    _make_record_line(source_event_id=7),
    _make_record_line(raw_value="\u3000"),
    _make_record_line(model_name=...),
    _make_record_line(labels=[]),
    _make_record_line(labels="Pipa"),
    _make_record_line(labels='["Pipa"]'),
    _make_record_line(labels=["Pipa", 3]),
    _make_record_line(labels=["Pipa", None]),
    _make_record_line(confidence_score="0.5"),
    _make_record_line(confidence_score=True),
    _make_record_line(confidence_score=1.5),
    _make_record_line(confidence_score=float("nan")),
    _make_record_line(extra=None),
    _make_record_line(categorized_at="2025-02-30T00:00:00Z"),
    _make_record_line(categorized_at="2025-03-04T24:00:00Z"),
    _make_record_line(categorized_at="2025-03-04T23:05:04"),
    _make_record_line(categorized_at="2025-03-04 23:05:04Z"),
    _make_record_line(categorized_at="2025-03-04T23:05:04.1234567Z"),
]

_TIMESTAMP_TYPE = pa.timestamp("us")
_STRING_LIST_TYPE = pa.list_(pa.string())
_DELIVERY_TYPE = pa.struct(
    {
        "site": pa.string(),
        "fee": pa.decimal128(12, 2),
        "due_dates": pa.list_(pa.date32()),
    }
)
# The second timestamp falls in New York's daylight saving time gap.
_TIMESTAMPS = [
    datetime(2025, 1, 1),
    datetime(2025, 3, 9, 2, 30, 0, 120000),
    datetime(2025, 6, 30, 23, 59, 59, 999999),
    datetime(2025, 7, 1),
    datetime(2025, 11, 2, 1, 30, 0, 1),
]


def _make_table(size, **columns):
    """Build a table of ``size`` rows from ``(type, values)`` pairs, cycling through each column's values."""
    return pa.table(
        {
            name: pa.array(list(itertools.islice(itertools.cycle(values), size)), dtype)
            for name, (dtype, values) in columns.items()
        }
    )


def _append_duplicate_rows(table):
    return pa.concat_tables([table, table.slice(3, 9)])


def _make_table_from_rows(rows, **dtypes):
    return _make_table(
        len(rows),
        **{name: (dtypes[name], values) for name, values in zip(dtypes, zip(*rows))},
    )


def _make_events():
    distinct_values = [f"Sewa pompa air tahap {number}" for number in range(210)]
    values = [*TEXTS, *distinct_values, *[SKEWED_VALUE] * 120, *TEXTS]
    table = _make_table(
        len(values),
        source_event_id=(pa.int64(), [*range(-2, 90), None, 7, 7, 7, 2**40]),
        raw_value=(pa.string(), values),
        package_id=(pa.int64(), [3, 3, None, 6, 999]),
        channel=(pa.string(), ["portal", " Portal", None]),
        event_time=(_TIMESTAMP_TYPE, [*_TIMESTAMPS, None, _TIMESTAMPS[0]]),
        ingested_at=(_TIMESTAMP_TYPE, _TIMESTAMPS),
        payload=(
            pa.string(),
            [
                '{"No Urut": 1, "no-urut": 2, "No Urut": 3}',
                '{"1st": {"inner": 1, "inner": 2}, "": 0, "??": null, " K\\u00f6de ": []}',
                '{"a": 1} and more',
                '{"a": 1}, {"b": 2}',
                "{'a': 1}",
                '{"a": NaN}',
                '{"a": "cut',
                '[{"a": 1}]',
                "{}",
                "null",
                None,
            ],
        ),
    )
    return _append_duplicate_rows(table)


def _make_packages():
    empty_delivery = {"site": None, "fee": None, "due_dates": None}
    full_delivery = {
        "site": " Balai",
        "fee": Decimal("0.10"),
        "due_dates": [date(2026, 1, 2), None],
    }
    amounts = [
        "0.00",
        "-5.25",
        "1000000000.00",
        "-1000000000.00",
        "999999999.99",
        "9999999999999999.99",
    ]
    return _make_table(
        75,
        id=(pa.int64(), range(222, -3, -3)),
        external_uuid=(pa.string(), [None, "0d9fc440-cd4f-75a0-a3b8-f5e56192bb7c"]),
        title=(pa.string(), [*TEXTS, SKEWED_VALUE]),
        note=(
            pa.string(),
            [
                *[f"catatan {number}" for number in range(11)],
                *TEXTS[::-1],
                *[None] * 28,
            ],
        ),
        supplier_name=(
            pa.string(),
            ["PT Satu", "CV Dua dan Rekan", "pipa air 2 inci", None],
        ),
        status=(pa.string(), [None, " "]),
        agency_no=(pa.int64(), [1, 1, 2, 3, 99, None]),
        amount=(pa.decimal128(18, 2), [*map(Decimal, amounts), None]),
        quantity=(pa.int32(), [9, 10, -1, None]),
        urgent=(pa.bool_(), [True, False, None]),
        signed_on=(
            pa.date32(),
            [date(2025, 3, 31), None, date(2025, 4, 1), date(2025, 12, 31)],
        ),
        updated_at=(_TIMESTAMP_TYPE, [*_TIMESTAMPS, None]),
        tag_list=(_STRING_LIST_TYPE, [*LABEL_LISTS, None]),
        delivery=(
            _DELIVERY_TYPE,
            [None, empty_delivery, full_delivery, full_delivery | {"due_dates": []}],
        ),
    )


def _make_taxonomy():
    rows = [
        (1, "Bangunan", None, None, None),
        (2, "Pipa Air", 1, None, ["pipa air", " PIPA  AIR ", "", None]),
        (3, "Pipa Air 2 inci", 2, None, ["pipa air 2 inci"]),
        (4, "Air Minum", 1, None, ["air minum", "air"]),
        (5, "Pipa Lama", 1, 2, ["pipa"]),
        (6, "Pipa Kuno", 1, 5, []),
        (7, "Putar A", None, 8, []),
        (8, "Putar B", None, 7, []),
        (9, "Yatim", 98, 99, []),
        (10, "Lingkar A", 11, None, ["kertas"]),
        (11, "Lingkar B", 10, None, ["kertas"]),
        (12, "Anak Lingkar", 10, None, ["sekali panjang", "panjang"]),
        (13, "Pompa Air", 1, None, ["pompa air"]),
        (14, "Mesin", 14, None, []),
        (15, "Pompa Air", 14, 15, []),
    ]
    int64 = pa.int64()
    return _make_table_from_rows(
        rows,
        category_no=int64,
        label=pa.string(),
        parent_no=int64,
        replaced_by=int64,
        terms=_STRING_LIST_TYPE,
    )


def _make_mappings():
    raw_values = [
        SKEWED_VALUE,
        "pipa air 2 inci",
        " pipa air 3 inci",
        "",
        SKEWED_VALUE,
        LONG_WORDS,
        "Sewa tahap 7 air pompa",
    ]
    return _make_table(
        170,
        mapping_id=(pa.int64(), [number * 37 % 171 for number in range(170)]),
        run_id=(pa.int64(), [1, 2]),
        column_name=(pa.string(), ["raw_value", "raw_value", "title", "supplier_name"]),
        batch_index=(pa.int32(), [1, 2, 2]),
        raw_value=(pa.string(), raw_values),
        labels=(_STRING_LIST_TYPE, [*LABEL_LISTS, *LABEL_LISTS[:3]]),
        model_name=(pa.string(), ["besar", "kecil", "Kecil"]),
        categorized_at=(
            _TIMESTAMP_TYPE,
            [*_TIMESTAMPS[:4] * 8, _TIMESTAMPS[4], *_TIMESTAMPS[:3] * 8],
        ),
    )


def _make_calls():
    table = _make_table(
        3 * len(REPLIES),
        call_id=(pa.int64(), range(1000)),
        run_id=(pa.int64(), [1] * 59 + [2] * 22),
        column_name=(pa.string(), ["title", "raw_value"]),
        batch_index=(pa.int32(), [5, 4, 3, 2, 1]),
        attempt=(pa.int32(), [1, 2, 1, 4]),
        correction=(pa.bool_(), [False, True, False, False, True]),
        raw_values=(
            _STRING_LIST_TYPE,
            [["a", "b"], [" a", None, "b", "b"], [], ["a", "b"], ["a", " "]],
        ),
        model_name=(pa.string(), ["besar", "kecil"]),
        requested_at=(_TIMESTAMP_TYPE, _TIMESTAMPS),
        latency_ms=(pa.int32(), [100, None, 2500, 0, 90, 90, 700]),
        reply=(pa.string(), [text for text, _ in REPLIES]),
    )
    return _append_duplicate_rows(table)


def _make_manifest():
    return _make_table(
        90,
        entry_id=(pa.int64(), range(90, 0, -1)),
        load_id=(pa.int64(), [1] * 70 + [2] * 15 + [3] * 5),
        batch_index=(pa.int32(), range(1, 13)),
        source_event_id=(pa.int64(), [*range(6, 17), 5000, 7]),
        raw_value=(pa.string(), [*TEXTS[8:], " " + SKEWED_VALUE, ""]),
    )


def _make_attempts():
    posts = [
        (1, 1, 1, 200),
        (1, 2, 1, None),
        (1, 2, 2, 299),
        (1, 2, 3, 204),
        (1, 3, 3, 300),
        (1, 4, 4, 500),
    ]
    posts += [
        (1, 4, 1, 201),
        *((1, batch, 4, None if batch % 2 else 199) for batch in range(5, 12)),
    ]
    posts += [(1, 5, 1, 429), (2, 1, 1, 202), (2, 2, 1, 200), (9, 1, 4, 500)]
    rows = [
        (
            post_id,
            *post[:3],
            10,
            post[3],
            None if post_id % 3 else 'field "labels" refused',
        )
        + (
            _TIMESTAMPS[1] + timedelta(seconds=post_id // 2 * 25),
            None if post[0] == 2 else post_id * 10,
        )
        for post_id, post in enumerate(posts)
    ]
    int64, int32 = pa.int64(), pa.int32()
    int_columns = {
        "batch_index": int32,
        "attempt": int32,
        "n_rows": int32,
        "status_code": int32,
    }
    return _append_duplicate_rows(
        _make_table_from_rows(
            rows,
            post_id=int64,
            load_id=int64,
            **int_columns,
            reason=pa.string(),
            sent_at=_TIMESTAMP_TYPE,
            duration_ms=int32,
        )
    )


def write(folder, empty=False):
    """Write all tables to ``folder`` as Parquet (schema only if ``empty``) and return the folder path as a string."""
    agencies = [
        (1, "Dinas", "Hulu", None),
        (2, "Dinas", None, "LAMA-2"),
        (3, " Balai", "Hilir", None),
    ]
    lines = [
        "\ufeff" + VALID_LINES[0],
        *VALID_LINES,
        "",
        " \u3000",
        *BAD_LINES,
        VALID_LINES[3],
    ]
    string_type = pa.string()
    tables = {
        "event_raw_staging": _make_events(),
        "original_data": _make_packages(),
        "agencies": _make_table_from_rows(
            agencies,
            agency_no=pa.int64(),
            agency=string_type,
            province=string_type,
            registry_ref=string_type,
        ),
        "taxonomy": _make_taxonomy(),
        "value_mappings": _make_mappings(),
        "model_replies": _make_calls(),
        "load_manifest": _make_manifest(),
        "load_attempts": _make_attempts(),
        "record_lines": _make_table(
            len(lines),
            line_id=(pa.int64(), range(1000)),
            file_name=(string_type, ["a.jsonl"]),
            line_text=(string_type, lines),
        ),
    }
    for name, table in tables.items():
        pq.write_table(
            table.slice(0, 0) if empty else table, folder / f"{name}.parquet"
        )
    return str(folder)
