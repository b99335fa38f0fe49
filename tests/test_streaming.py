"""Test that streaming results match batch results regardless of arrival order, batching, restarts and replays."""

import json
import random
import urllib.error
import urllib.request
from contextlib import contextmanager
from datetime import datetime
from io import BytesIO

import pytest
from pyspark.errors import StreamingQueryException
from shelfrank.operators.split import Ratings
from shelfrank.queries import features_sql, inputs, streams_sql
from shelfrank.sources.endpoints import FeedClient, http_get
from shelfrank.sources.tables import read_table, stream_table
from shelfrank.streaming import interactions
from shelfrank.streaming.requests import RecommendationRequestJob
from tests.awkward_data import write_part
from tests.comparison import assert_matches_sql, collect_sorted_rows

NOON = datetime(2026, 1, 2, 12)
VALID_RESPONSE_BODY = json.dumps(
    {
        "products": [
            {"id": 7, "title": "Wok", "category": "pans", "price": 9.5, "rating": 4}
        ]
    }
)


@pytest.fixture
def deliver(spark, awkward_dir, tmp_path):
    """Return a function that streams a table to a job in three shuffled parts, using a new job instance for each.

    The second run crashes after writing its micro-batch but before Spark commits it, so the third run replays it.
    """

    def run_job(table_name, job_class, *job_args):
        class CrashingJob(job_class):
            def apply(self, batch_df, batch_id):
                super().apply(batch_df, batch_id)
                raise ConnectionError("lost before the commit")

        rows = collect_sorted_rows(read_table(spark, awkward_dir, table_name))
        random.Random(0).shuffle(rows)
        job_dir, stream_df = str(tmp_path / "job"), None
        for part in range(3):
            write_part(
                tmp_path / f"{table_name}.parquet" / f"part-{part}.parquet",
                table_name,
                rows[part::3],
            )
            stream_df = stream_table(spark, str(tmp_path), table_name)
            if part == 0:
                job_class(spark, job_dir, *job_args).drain(stream_df)
            elif part == 1:
                with pytest.raises(
                    StreamingQueryException, match="lost before the commit"
                ):
                    CrashingJob(spark, job_dir, *job_args).drain(stream_df)
        return job_class(spark, job_dir, *job_args).drain(stream_df)

    return run_job


@pytest.fixture
def model(spark, awkward_dir):
    return inputs.load_deployed_model(
        spark, awkward_dir, Ratings.of(inputs.events(spark, awkward_dir))
    )


def test_distinct_interactions(deliver, awkward_dir):
    job = deliver("raw_interactions", interactions.InteractionDeduplicator)
    assert_matches_sql(job.interactions(), streams_sql.STREAM_DEDUPLICATE, awkward_dir)


def test_item_features(deliver, awkward_dir):
    job = deliver("raw_interactions", interactions.StreamingItemFeatures)
    assert_matches_sql(job.table.read(), streams_sql.STREAM_ITEM_FEATURES, awkward_dir)


def test_user_features(deliver, awkward_dir):
    job = deliver("raw_interactions", interactions.StreamingUserFeatures)
    assert_matches_sql(job.features(), features_sql.REFRESH_USER_FEATURES, awkward_dir)


def test_daily_activity(spark, deliver, awkward_dir):
    job = deliver(
        "raw_interactions",
        interactions.DailyActivity,
        read_table(spark, awkward_dir, "raw_products"),
    )
    assert_matches_sql(job.activity(), streams_sql.STREAM_DAILY_ACTIVITY, awkward_dir)


def test_model_error(deliver, model, awkward_dir):
    job = deliver("raw_interactions", interactions.ModelMonitor, model)
    assert_matches_sql(job.errors(), streams_sql.STREAM_MODEL_ERROR, awkward_dir)


def test_requests_are_served_exactly_once_and_unknown_users_are_logged(
    deliver, model, awkward_dir
):
    job = deliver("recommend_requests", RecommendationRequestJob, model)
    assert_matches_sql(
        job.answers.read(), streams_sql.STREAM_RECOMMEND_REQUESTS, awkward_dir
    )
    unknown_users_sql = "SELECT DISTINCT request_id, user_id FROM recommend_requests ANTI JOIN model_users USING (user_id)"
    assert_matches_sql(
        job.log.read().where("status = 'user_not_found'").drop("status"),
        unknown_users_sql,
        awkward_dir,
    )


@pytest.mark.parametrize(
    ("answers", "pauses"),
    [
        ([(200, VALID_RESPONSE_BODY)], []),
        ([(None, None), (200, VALID_RESPONSE_BODY)], [2]),
        (
            [(503, VALID_RESPONSE_BODY), (200, "{}"), (200, VALID_RESPONSE_BODY[:-1])],
            [2, 4],
        ),
    ],
)
def test_request_is_retried_with_backoff_on_invalid_response(answers, pauses):
    def fake_transport(request, timeout):
        assert timeout == 30
        return answers[request["attempt"] - 1]

    retry_delays = []
    responses = FeedClient(transport=fake_transport, pause=retry_delays.append).call(
        {"url": "https://shop.invalid/"}
    )
    assert [
        (response["http_status"], response["body"]) for response in responses
    ] == answers
    assert retry_delays == pauses


def test_http_get_returns_failures_without_raising(monkeypatch):
    def failing_urlopen(request, timeout):
        if "slow" in request.full_url:
            raise TimeoutError
        raise urllib.error.HTTPError(
            request.full_url, 429, "Too Many Requests", {}, BytesIO(b"later")
        )

    monkeypatch.setattr(urllib.request, "urlopen", failing_urlopen)
    assert http_get({"url": "https://busy.invalid/"}, 1) == (429, "later")
    assert http_get({"url": "https://slow.invalid/"}, 1) == (None, None)
    assert http_get({"url": "file:///anything"}, 1) == (None, None)


@contextmanager
def unreadable(*folders):
    """Temporarily corrupt every Parquet file under the given folders so that any read fails."""
    original_contents = {
        path: path.read_bytes()
        for folder in folders
        for path in folder.rglob("*.parquet")
    }
    assert original_contents
    for path in original_contents:
        path.write_bytes(b"unreadable")
    yield
    for path, content in original_contents.items():
        path.write_bytes(content)


def test_deduplicates_without_reading_stored_rows(spark, awkward_dir, tmp_path):
    table_name = "raw_interactions"
    job = interactions.InteractionDeduplicator(spark, str(tmp_path / "job"))
    rows = collect_sorted_rows(read_table(spark, awkward_dir, table_name))
    write_part(
        tmp_path / f"{table_name}.parquet" / "part-0.parquet", table_name, rows[::2]
    )
    job.drain(stream_table(spark, str(tmp_path), table_name))
    write_part(tmp_path / f"{table_name}.parquet" / "part-1.parquet", table_name, rows)
    with unreadable(tmp_path / "job" / "interactions"):
        job.drain(stream_table(spark, str(tmp_path), table_name))
    assert_matches_sql(job.interactions(), streams_sql.STREAM_DEDUPLICATE, awkward_dir)
