"""Resume, sync and backfill are idempotent: pending work runs once and reruns are no-ops."""

import json
import math
from datetime import datetime

import pytest

from labelmill.errors import LoadAborted
from labelmill.operators.batching import BatchPolicy
from labelmill.operators.frames import create_small_dataframe
from labelmill.plans.backfill import (
    backfill_labels,
    get_labelled_events_table,
    store_labelled_events,
)
from labelmill.plans.sync import sync_changes
from labelmill.queries.upkeep import resume_aborted_run
from labelmill.rehearsal import EchoSender
from labelmill.sinks.api import ApiSink
from tests.helpers import assert_same_rows, run_sql

EVENT_SCHEMA = "source_event_id bigint, raw_value string, ingested_at timestamp_ntz"
ENTRY_SCHEMA = "entry_id long, load_id long, batch_index int, source_event_id long, raw_value string"
POST = "load_id long, batch_index int, status_code int, sent_at timestamp_ntz"
MAY = datetime(2025, 5, 1)
JUNE = datetime(2025, 6, 1)
FUTURE = datetime(2999, 1, 1)


@pytest.mark.parametrize("dataset", ["generated_dir", "odd_dir", "empty_dir"])
def test_resume_labels_and_delivers_each_package_once_across_three_runs(
    spark, request, dataset
):
    data_dir = request.getfixturevalue(dataset)
    _, packages = run_sql(data_dir, "SELECT id, title FROM original_data ORDER BY id")
    rows = sorted(resume_aborted_run(spark, data_dir).collect())
    rejected_batch = math.ceil(math.ceil(len(packages) / 10) / 2)
    assert [row[:2] for row in rows] == packages
    for row_index, row in enumerate(rows):
        expected_labels = (row.title or "").split()[:1]
        assert (json.loads(row.title_categorized), row.times_labelled) == (
            expected_labels,
            len(expected_labels),
        )
        assert row.batch_index == row_index // 10 + 1
        assert row.run_no in (
            {2}
            if row.batch_index < rejected_batch
            else {3} if row.batch_index == rejected_batch else {2, 3}
        )


def test_sync_posts_new_and_changed_records_until_accepted(spark, calls, tmp_path):
    event_rows = [
        (1, "same ", MAY),
        (2, "old", MAY),
        (2, "new", JUNE),
        (10, "refused", MAY),
    ]
    event_rows += [(None, "no id", MAY), (4, " ", MAY)]
    entry_rows = [(1, 7, 1, 1, " same"), (2, 7, 1, 2, "old"), (3, 7, 2, 10, "refused")]
    input_dfs = (
        create_small_dataframe(spark, event_rows, EVENT_SCHEMA),
        create_small_dataframe(spark, entry_rows, ENTRY_SCHEMA),
        create_small_dataframe(spark, [(7, 1, 200, FUTURE), (7, 2, 500, MAY)], POST),
    )

    def run_sync(sender):
        result = sync_changes(
            *input_dfs,
            ApiSink(calls.sender(sender), BatchPolicy(1, 1)),
            str(tmp_path / "ledger")
        )
        return result.new, result.changed, result.unchanged

    with pytest.raises(LoadAborted):
        run_sync(EchoSender(refuse=lambda post: post.batch_index == 2))
    assert [run_sync(EchoSender()), run_sync(EchoSender())] == [(1, 0, 2), (0, 0, 3)]
    posted_rows = sorted(
        tuple(json.loads(call["body"])["rows"][0].values()) for call in calls.all()
    )
    assert posted_rows == [
        ("10", "refused", "new"),
        ("10", "refused", "new"),
        ("2", "new", "changed"),
    ]


def test_backfill_atomically_rewrites_only_changed_partitions(spark, tmp_path):
    def create_mappings_df(**label_by_value):
        rows = [
            ("raw_value", value, [label]) for value, label in label_by_value.items()
        ]
        return create_small_dataframe(
            spark, rows, "column_name string, raw_value string, labels array<string>"
        )

    table = get_labelled_events_table(spark, str(tmp_path))
    events_df = create_small_dataframe(
        spark, [(1, "a", MAY), (2, " b", JUNE), (None, None, JUNE)], EVENT_SCHEMA
    )
    store_labelled_events(events_df, create_mappings_df(a="A", b="B"), table)
    original_rows = table.read().collect()
    assert backfill_labels(table, create_mappings_df(a="A", b="C")) == ["2025-06"]
    max(tmp_path.glob("*/_SUCCESS")).unlink()
    assert_same_rows(table.read().collect(), original_rows)

    assert [
        backfill_labels(table, create_mappings_df(a="A", b="C")) for _ in range(2)
    ] == [["2025-06"], []]
    assert len(list(tmp_path.glob("*/ingest_month=2025-05"))) == 1
    expected_june_rows = [
        (2, " b", '["C"]', '["B"]', "2025-06"),
        (None, None, "[]", None, "2025-06"),
    ]
    assert_same_rows(
        table.read().collect(),
        [(1, "a", '["A"]', None, "2025-05"), *expected_june_rows],
    )
