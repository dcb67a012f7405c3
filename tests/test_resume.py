"""Tests that restarted and incremental jobs skip completed work."""

import json

import pytest

from labelmill.categorizers.rules import RuleCategorizer
from labelmill.errors import SettingsError
from labelmill.operators.batching import BatchPolicy
from labelmill.plans.resume import (
    ResumableCategorization,
    categorize_new_values,
    resume_loads,
)
from labelmill.rehearsal import EchoSender, LengthLimitedCategorizer
from labelmill.stores.mappings import MappingStore
from tests.helpers import texts

TWO_PER_BATCH_POLICY = BatchPolicy(batch_size=2, max_attempts=1)


def test_restart_sends_only_unfinished_batches_from_saved_plan(spark, calls, tmp_path):
    def restart_job():
        return ResumableCategorization(
            spark, str(tmp_path / "run"), TWO_PER_BATCH_POLICY, wave_size=2
        )

    assert (
        restart_job().plan(texts(spark, "a", "b", "cc", "d", "e", "f", "g"), ["text"])
        == 4
    )
    assert restart_job().run(LengthLimitedCategorizer(max_length=1), last_batch=3) == 3
    assert restart_job().waves_saved() == 2

    assert restart_job().plan(texts(spark, "the source has changed"), ["text"]) == 4
    assert restart_job().run(calls.categorizer()) == 2
    assert restart_job().run(calls.categorizer()) == 0
    assert calls.values() == ["cc", "d", "g"]
    assert sorted(row.labels[0] for row in restart_job().mappings().collect()) == [
        "a",
        "b",
        "cc",
        "d",
        "e",
        "f",
        "g",
    ]


def test_run_requires_saved_plan(spark, tmp_path):
    with pytest.raises(SettingsError, match="no planned categorization"):
        ResumableCategorization(spark, str(tmp_path)).run(RuleCategorizer())


def test_incremental_runs_categorize_only_unmapped_values(spark, calls, tmp_path):
    store = MappingStore(spark, str(tmp_path / "store"))
    categorize_new_values(
        texts(spark, "a", "b", "cc"),
        ["text"],
        store,
        LengthLimitedCategorizer(max_length=1),
        TWO_PER_BATCH_POLICY,
    )
    for _ in range(2):
        categorize_new_values(
            texts(spark, " a", "cc", "d"),
            ["text"],
            store,
            calls.categorizer(),
            TWO_PER_BATCH_POLICY,
        )

    assert calls.values() == ["cc", "d"]
    assert store.table.version() == 2
    model_by_value = {row.raw_value: row.model_name for row in store.read().collect()}
    assert model_by_value == {
        "a": "rules-v1",
        "b": "rules-v1",
        "cc": "logged",
        "d": "logged",
    }


def test_resume_loads_posts_unfinished_batches_until_accepted(spark, calls, tmp_path):
    manifest_df = spark.createDataFrame(
        [
            (1, 5, 1, 70, "done"),
            (3, 5, 2, 72, "second"),
            (2, 5, 2, 71, "first"),
            (4, 6, 1, 70, "never sent"),
        ],
        "entry_id bigint, load_id bigint, batch_index int, source_event_id bigint, raw_value string",
    )
    attempts_df = spark.createDataFrame(
        [(5, 1, 200), (5, 2, None)], "load_id bigint, batch_index int, status_code int"
    )
    senders = [
        EchoSender(refuse=lambda post: post.batch_key == "6-1"),
        EchoSender(),
        EchoSender(),
    ]
    journal_path = str(tmp_path / "journal")
    results = [
        resume_loads(
            manifest_df,
            attempts_df,
            calls.sender(sender),
            journal_path,
            TWO_PER_BATCH_POLICY,
        )
        for sender in senders
    ]

    assert [(result.loaded_records, result.failed_records) for result in results] == [
        (2, 1),
        (1, 0),
        (0, 0),
    ]
    posts = sorted((call["batch_key"], call["body"]) for call in calls.all())
    assert [key for key, _ in posts] == ["5-2", "6-1", "6-1"]
    assert [row["raw_value"] for row in json.loads(posts[0][1])["rows"]] == [
        "first",
        "second",
    ]
