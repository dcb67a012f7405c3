"""Tests for abort propagation across tasks, rate limiting with backoff, and resuming aborted runs."""

import dataclasses
import json
import time
from collections import Counter

import pytest
from pyspark import TaskContext

from labelmill.categorizers.rules import RuleCategorizer
from labelmill.endpoint import RateLimited, Response
from labelmill.errors import CategorizationAborted, LoadAborted, SettingsError
from labelmill.operators import batching
from labelmill.operators.batching import BatchPolicy
from labelmill.operators.categorize import OnFailure, categorize_columns
from labelmill.operators.sending import StopSignal
from labelmill.plans.dispatch import run_job
from labelmill.plans.settings import Settings
from labelmill.rehearsal import EchoSender, FirstWordCategorizer
from labelmill.sinks.api import ApiSink
from tests.helpers import texts

ONE_PER_BATCH_POLICY = BatchPolicy(batch_size=1, max_attempts=1)


def with_delay(handler):
    def delayed_handler(request):
        time.sleep(0.05)
        return handler(request)

    return delayed_handler


def test_tasks_started_after_failed_post_send_no_requests(spark, monkeypatch):
    monkeypatch.setattr(batching, "BATCHES_PER_TASK", 10)

    def sender(post):
        return Response(500 if post.batch_index == 1 else 200, str(time.time()))

    with pytest.raises(LoadAborted, match="batch 1 ") as exc_info:
        ApiSink(with_delay(sender), ONE_PER_BATCH_POLICY).load(spark.range(600))
    posts = (
        exc_info.value.result.post_log.filter("attempts > 0")
        .orderBy("batch_index")
        .collect()
    )
    assert (
        len(posts) < 200
        and max(float(post.response) for post in posts) < float(posts[0].response) + 1
    )


def test_tasks_started_after_categorizer_failure_send_no_requests(
    spark, monkeypatch, calls
):
    monkeypatch.setattr(batching, "BATCHES_PER_TASK", 10)
    categorizer = calls.categorizer(with_delay(FirstWordCategorizer(fails_on="1001")))
    df = texts(spark, *map(str, range(1000, 1600)))
    with pytest.raises(CategorizationAborted, match="batch 2 "):
        categorize_columns(
            df, ["text"], categorizer, ONE_PER_BATCH_POLICY, OnFailure.ABORT
        )
    assert calls.values()[:2] == ["1000", "1001"] and len(calls.values()) < 200


@pytest.mark.parametrize("is_reachable", [True, False])
def test_stop_signal_stops_only_later_batches(tmp_path, is_reachable):
    uri = tmp_path.as_uri() if is_reachable else "unknown://store/folder"
    reporter = StopSignal(uri)
    observer = StopSignal(uri)
    reporter.report(10, "b-é")
    assert [
        reporter.stops(*batch)
        for batch in ((99, "a"), (9, "b-é"), (10, "b-é"), (11, "b-é"))
    ] == [0, 0, 0, 1]
    assert observer.stops(1, "c") == is_reachable


def test_max_tasks_limits_concurrency_and_keeps_tasks_small(spark, monkeypatch):
    monkeypatch.setattr(batching, "BATCHES_PER_TASK", 10)

    def sender(_post):
        return Response(
            200, f"{TaskContext.get().stageId()} {TaskContext.get().partitionId()}"
        )

    result = ApiSink(
        sender, dataclasses.replace(ONE_PER_BATCH_POLICY, max_tasks=2)
    ).load(spark.range(70))
    posts_per_task = Counter(post.response for post in result.post_log.collect())
    assert (
        result.loaded_records == posts_per_task.total() == 70
        and max(posts_per_task.values()) <= 20
    )
    assert max(Counter(task.split()[0] for task in posts_per_task).values()) == 2


def test_rate_limited_requests_do_not_count_toward_max_attempts(spark, calls):
    def sender(_post):
        return (
            Response(429, retry_after=0.01) if len(calls.all()) <= 6 else Response(200)
        )

    def categorizer(request):
        if len(calls.all()) <= 13:
            raise RateLimited(Response(503, retry_after=0.01))
        return RuleCategorizer()(request)

    assert (
        ApiSink(calls.sender(sender), ONE_PER_BATCH_POLICY)
        .load(spark.range(1))
        .loaded_records
        == 1
    )
    categorize_columns(
        texts(spark, "a"),
        ["text"],
        calls.categorizer(categorizer),
        ONE_PER_BATCH_POLICY,
    ).require_success()
    assert len(calls.all()) == 14


def test_exponential_backoff_is_bounded_by_max_wait(monkeypatch):
    delays = []
    monkeypatch.setattr(time, "sleep", delays.append)
    with pytest.raises(RateLimited):
        BatchPolicy(max_wait_seconds=10).patiently(Response(429).unless_rate_limited)
    assert delays == [0.5, 1, 2, 4]


@pytest.mark.parametrize("mode", ["raw_to_api", "categorize_to_api", "record_etl"])
def test_aborted_job_resumes_using_only_saved_state(spark, calls, tmp_path, mode):
    query = "SELECT id AS source_event_id, 'pipa ' || id AS raw_value FROM range({}) ORDER BY 1"
    settings = Settings(
        mode,
        source_query=query.format(45),
        target_type="api",
        state_path=str(tmp_path / "run"),
        load_max_retries=0,
    )
    failing_sender = EchoSender(refuse=lambda post: post.batch_index == 3)
    with pytest.raises(LoadAborted, match="batch 3 "):
        run_job(spark, settings, calls.categorizer(), calls.sender(failing_sender))
    outcomes_df = spark.read.parquet(
        f"{settings.state_path}/load/outcomes", recursiveFileLookup=True
    )
    assert outcomes_df.filter("outcome = 'failed'").first().response == "refused"

    empty_source_settings = dataclasses.replace(settings, source_query=query.format(0))
    for _ in range(2):
        summary = run_job(
            spark, empty_source_settings, calls.categorizer(), calls.sender()
        )
        assert summary["load_result"]["loaded_records"] == 45
    posts = [call for call in calls.all() if "body" in call]
    assert sorted(post["batch_index"] for post in posts) == [1, 2, 3, 3, 4, 5]
    bodies = {post["batch_key"]: post["body"] for post in posts}
    assert sum(len(json.loads(body)["rows"]) for body in bodies.values()) == 45
    assert len(calls.all()) - len(posts) == (0 if mode == "raw_to_api" else 5)


def test_rejects_saved_state_from_another_job(spark, tmp_path):
    settings = Settings(
        source_query="SELECT 1 AS a", target_type="api", state_path=str(tmp_path)
    )
    run_job(spark, settings, sender=EchoSender())
    with pytest.raises(SettingsError, match="another job"):
        run_job(
            spark,
            dataclasses.replace(settings, source_query="SELECT 1 AS b"),
            sender=EchoSender(),
        )
