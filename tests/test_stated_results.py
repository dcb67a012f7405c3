"""Tests for report queries on small tables, with hand-computed expected rows and schemas."""

from datetime import date, datetime
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.types import StructType

from labelmill.categorizers.protocol import format_reply
from labelmill.queries import (
    audits,
    load_history,
    preflight,
    replies,
    stored_mappings,
    taxonomy,
)
from tests.helpers import assert_same_rows

MAY = datetime(2025, 5, 1)
JUNE = datetime(2025, 6, 1)
# A synthetic model reply that also labels a value that was not in the request.
VALID_REPLY = format_reply(" Barang ", [("a", ["A"]), ("b", ["B"]), ("unasked", ["U"])])

#: Column names and rows for each input table. Unlisted columns are null.
TABLES = {
    "value_mappings": (
        "mapping_id run_id batch_index column_name raw_value labels model_name categorized_at",
        (1, 1, 2, "raw_value", "meja dan kursi", ["Meja", "Mebel"], "old", MAY),
        (
            2,
            1,
            1,
            "raw_value",
            "meja dan kursi",
            ["Mebel", "Meja", "Meja", None],
            "old",
            MAY,
        ),
        (3, 2, 1, "raw_value", "meja dan kursi", ["Meja"], "new", JUNE),
        (4, 2, 1, "title", "pipa 2", ["Bangku", " pipa "], "new", JUNE),
        (5, 2, 1, "title", "pipa 30", [" pipa ", "Bangku"], "new", JUNE),
        (6, 2, 1, "status", "ok", ["", "Asing"], "new", JUNE),
    ),
    "event_raw_staging": (
        "source_event_id raw_value payload",
        (1, " meja dan kursi", '{"A b": 1, "a-B": 2}'),
        (1, "meja dan kursi", '{"A b": 1, "2": null}'),
        (2, "Meja Rapat meja", "[1]"),
        (3, "x", '{"cut": '),
        (4, "x", None),
        (None, " ", None),
    ),
    "original_data": (
        "id title note status agency_no amount signed_on",
        (1, " pipa 2", "n" * 256, "ok", 1, Decimal("1.50"), date(2025, 7, 1)),
        (2, "pipa 30", "n" * 255, "OK", 1, Decimal(-(10**9)), date(2025, 9, 30)),
        (3, None, None, "ok", 9, None, None),
    ),
    "agencies": ("agency_no agency province", (1, "Dinas", "Hulu")),
    "taxonomy": (
        "category_no label parent_no replaced_by terms",
        (1, "Mebel", None, None, None),
        (2, "Meja", 1, None, ["meja"]),
        (3, "Meja Rapat", 2, None, [" MEJA  rapat"]),
        (4, "Bangku", 1, 2, ["kursi"]),
        (5, "Pipa", None, 5, []),
    ),
    "load_manifest": (
        "entry_id load_id batch_index source_event_id raw_value",
        (1, 7, 1, 1, "meja dan kursi "),
        (2, 7, 1, 2, "lama"),
        (3, 7, 1, 9, "hilang"),
        (4, 7, 2, 3, "x"),
        (5, 8, 1, 4, "x"),
    ),
    "load_attempts": (
        "post_id load_id batch_index attempt status_code reason sent_at",
        (1, 7, 1, 1, 200, None, MAY),
        (1, 7, 1, 1, 200, None, MAY),
        (2, 7, 1, 2, 201, None, JUNE),
        (3, 7, 2, 4, None, "timeout", JUNE),
        (4, 7, 2, 3, 500, "busy", MAY),
        (5, 9, 1, 1, 200, None, MAY),
    ),
    "model_replies": (
        "call_id run_id column_name batch_index attempt correction raw_values model_name reply",
        (1, 1, "title", 1, 1, False, ["c"], "old", None),
        (2, 1, "title", 2, 2, False, ["a", "b"], "new", "{"),
        (3, 1, "title", 2, 2, True, ["a", "b"], "new", VALID_REPLY),
        (3, 1, "title", 2, 2, True, ["a", "b"], "new", VALID_REPLY),
    ),
}

#: Expected DDL schema and rows for each query.
EXPECTED_RESULTS = {
    audits.label_changes: (
        "mapping_id long, column_name string, raw_value string, previous_mapping_id long, added string, removed string",
        (3, "raw_value", "meja dan kursi", 2, "[]", '["Mebel"]'),
    ),
    audits.model_agreement: (
        """column_name string, model_a string, model_b string, shared_values long, equal_values long,
        mean_overlap double""",
        ("raw_value", "new", "old", 1, 0, 0.5),
    ),
    audits.spec_merge_audit: (
        """column_name string, text_pattern string, labels string, n_values long, lowest_value string,
        highest_value string""",
        ("title", "pipa 0", '[" pipa ", "Bangku"]', 2, "pipa 2", "pipa 30"),
    ),
    audits.unsplit_value_audit: (
        "column_name string, raw_value string, mapping_id long, n_pieces int, n_labels int",
        ("raw_value", "meja dan kursi", 3, 2, 1),
    ),
    stored_mappings.mapping_coverage: (
        """column_name string, text_rows long, mapped_rows long, distinct_values long, mapped_values long,
        row_coverage double, calls_needed long""",
        ("raw_value", 5, 2, 3, 1, 0.4, 1),
        ("title", 2, 2, 2, 2, 1.0, 0),
        ("supplier_name", 0, 0, 0, 0, None, 0),
        ("status", 3, 2, 2, 1, 2 / 3, 1),
    ),
    stored_mappings.top_unmapped_values: (
        "column_name string, value_no int, raw_value string, n_rows long",
        ("raw_value", 1, "x", 2),
        ("raw_value", 2, "Meja Rapat meja", 1),
        ("status", 1, "OK", 1),
    ),
    stored_mappings.label_spend: (
        "label string, province string, signed_quarter string, packages long, total_amount decimal(38,2)",
        ("Bangku", "Hulu", "2025-Q3", 2, Decimal("-999999998.50")),
        (" pipa ", "Hulu", "2025-Q3", 2, Decimal("-999999998.50")),
        ("(none)", "(none)", "(none)", 1, Decimal("0.00")),
    ),
    stored_mappings.merge_mappings: (
        "run_id long, column_name string, raw_value string, batch_index int, labels string, overridden long",
        (1, "raw_value", "meja dan kursi", 2, '["Meja", "Mebel"]', 1),
        (2, "raw_value", "meja dan kursi", 1, '["Meja"]', 0),
        (2, "title", "pipa 2", 1, '["Bangku", " pipa "]', 0),
        (2, "title", "pipa 30", 1, '[" pipa ", "Bangku"]', 0),
        (2, "status", "ok", 1, '["", "Asing"]', 0),
    ),
    preflight.target_schema_check: (
        "id long, column_name string, violation string",
        (1, "note", "too_long"),
        (2, "amount", "out_of_range"),
        *((3, name, "missing") for name in ("title", "amount", "signed_on")),
    ),
    preflight.normalize_payload_keys: (
        "raw_key string, normalized_key string, n_rows long, lost_rows long",
        ("A b", "a_b", 2, 1),
        ("a-B", "a_b", 1, 0),
        ("2", "col_2", 1, 0),
    ),
    load_history.load_outcomes: (
        """load_id long, batch_index int, n_rows long, posts long, accepted_posts long, outcome string,
        last_status_code int, last_reason string""",
        (7, 1, 3, 2, 2, "loaded", 201, None),
        (7, 2, 1, 2, 0, "failed", None, "timeout"),
        (8, 1, 1, 0, 0, "pending", None, None),
    ),
    load_history.load_summary: (
        """load_id long, total_records long, loaded_records long, failed_records long, pending_records long,
        failed_batches long, failure_preview string""",
        (7, 4, 3, 1, 0, 1, "2"),
        (8, 1, 0, 0, 1, 0, ""),
    ),
    load_history.dead_letters: (
        """entry_id long, load_id long, batch_index int, source_event_id string, raw_value string, status_code int,
        reason string""",
        (4, 7, 2, "3", "x", None, "timeout"),
    ),
    load_history.load_reconciliation: (
        "source_event_id long, source_rows long, deliveries long, finding string",
        (1, 2, 2, "repeated"),
        (2, 1, 2, "changed"),
        (3, 1, 0, "missing"),
        (4, 1, 0, "missing"),
        (9, 0, 2, "orphan"),
    ),
    replies.batch_summary: (
        """run_id long, column_name string, batch_index int, n_values int, calls long, corrections long, attempts int,
        status string""",
        (1, "title", 1, 1, 1, 0, 1, "error"),
        (1, "title", 2, 2, 2, 1, 2, "ok"),
    ),
    replies.column_report: (
        """run_id long, column_name string, total_values long, mapped_values long, ok_batches long, error_batches long,
        column_description string""",
        (1, "title", 3, 3, 1, 1, "Barang"),
    ),
    replies.reply_quality_by_model: (
        """model_name string, calls long, valid_calls long, retry_calls long, correction_calls long,
        valid_corrections long, valid_share double""",
        ("old", 1, 0, 0, 0, 0, 0.0),
        ("new", 2, 1, 2, 1, 1, 0.5),
    ),
    taxonomy.taxonomy_labels: (
        "raw_value string, label string, first_word int",
        ("meja dan kursi", "Meja", 1),
        ("Meja Rapat meja", "Meja Rapat", 1),
        ("Meja Rapat meja", "Meja", 3),
    ),
    taxonomy.canonical_labels: (
        "mapping_id long, label_no int, label string, canonical_label string, hops int, resolution string",
        *(
            (*label_key, "Meja", "Meja", 0, "current")
            for label_key in ((1, 1), (2, 2), (2, 3), (3, 1))
        ),
        *(
            (*label_key, "Mebel", "Mebel", 0, "current")
            for label_key in ((1, 2), (2, 1))
        ),
        *(
            (*label_key, "Bangku", "Meja", 1, "replaced")
            for label_key in ((4, 1), (5, 2))
        ),
        *(
            (*label_key, " pipa ", None, None, "broken")
            for label_key in ((4, 2), (5, 1))
        ),
        (6, 2, "Asing", None, None, "unknown"),
    ),
    taxonomy.most_specific_labels: (
        "mapping_id long, labels string, n_removed int",
        (1, '["Meja"]', 1),
        (2, '["Meja", "Meja"]', 2),
        (3, '["Meja"]', 0),
        (4, '["Bangku", " pipa "]', 0),
        (5, '[" pipa ", "Bangku"]', 0),
        (6, '["", "Asing"]', 0),
    ),
    taxonomy.category_rollup: (
        "category_no long, label string, direct_rows long, total_rows long",
        (1, "Mebel", 0, 2),
        (2, "Meja", 2, 2),
        (3, "Meja Rapat", 0, 0),
        (4, "Bangku", 0, 0),
        (5, "Pipa", 0, 0),
    ),
}


@pytest.fixture(scope="module")
def stated_dir(tmp_path_factory, empty_dir):
    data_dir = tmp_path_factory.mktemp("stated")
    for name, (columns, *rows) in TABLES.items():
        records = [dict(zip(columns.split(), row, strict=True)) for row in rows]
        schema = pq.read_schema(f"{empty_dir}/{name}.parquet")
        pq.write_table(
            pa.Table.from_pylist(records, schema), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


@pytest.mark.parametrize("query", EXPECTED_RESULTS)
def test_report_matches_expected_schema_and_rows(spark, stated_dir, query):
    (expected_schema, *expected_rows), result_df = EXPECTED_RESULTS[query], query(
        spark, stated_dir
    )
    assert (
        result_df.schema.simpleString()
        == StructType.fromDDL(expected_schema).simpleString()
    )
    assert_same_rows(result_df.collect(), expected_rows)
