"""Tests for incremental jobs: late data, duplicates, restarts and crash recovery.

All test data is synthetic and all failures are simulated.
"""

from dataclasses import replace
from datetime import UTC, date, datetime

import pytest
from pyspark.errors import StreamingQueryException
from fitloom.sources.versions import VersionedFolder
from fitloom.streaming import monitoring
from fitloom.streaming.monitoring import ARTICLE_SCHEMA, LOG_SCHEMA, SCORE_SCHEMA
from fitloom.streaming.refit import IncrementalBillModel
from fitloom.streaming.runner import read_parquet_stream
from tests.support import assert_rows_equal, settings

VENUES_SCHEMA = "org_id long, city string, average_bill double, rubrics_id string, features_id string"


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a function that appends rows to the input directory and restarts the job."""

    def append_and_run(job, schema, rows):
        spark.createDataFrame(rows, schema).write.mode("append").parquet(
            str(tmp_path / "inbox")
        )
        return job(
            read_parquet_stream(spark, str(tmp_path / "inbox"), schema),
            str(tmp_path / "job"),
        )

    return append_and_run


def make_timestamp(day, hour=0):
    return datetime(2025, 3, day, hour, tzinfo=UTC)


def test_late_duplicate_with_lower_row_number_replaces_stored_row(deliver):
    job = monitoring.update_clean_news
    deliver(
        job, ARTICLE_SCHEMA, [(5, None, "u", None, None, 1), (6, "b", "", "s", 1, 0)]
    )
    late_rows = [
        (2, "", "u", "unknown", None, 1),
        (9, "b", "", "s", 1, 0),
        (1, "b", "", "s", 1, None),
    ]
    assert_rows_equal(
        deliver(job, ARTICLE_SCHEMA, late_rows), [late_rows[0], (6, "b", "", "s", 1, 0)]
    )


def test_best_epoch_is_recomputed_after_worse_update_and_crash(deliver, monkeypatch):
    job = monitoring.update_best_epochs
    original_commit = VersionedFolder.commit
    initial_rows = [
        (1, 1, 0, 0.5, make_timestamp(2)),
        (1, 1, 1, 0.3, make_timestamp(2)),
        (2, 1, 0, None, make_timestamp(2)),
    ]
    assert_rows_equal(
        deliver(job, LOG_SCHEMA, initial_rows),
        [(1, 2, 1, 1, 0.3), (2, 1, None, None, None)],
    )

    def commit_then_crash(*args):
        original_commit(*args)
        raise OSError("made-up crash")

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(VersionedFolder, "commit", commit_then_crash)
        deliver(job, LOG_SCHEMA, [(1, 1, 1, 0.9, make_timestamp(4))])
    stale_rows = [(1, 1, 1, 0.1, make_timestamp(3))]
    assert_rows_equal(
        deliver(job, LOG_SCHEMA, stale_rows),
        [(1, 2, 1, 0, 0.5), (2, 1, None, None, None)],
    )


def test_late_and_duplicate_scores_are_counted_once_by_utc_date(spark, deliver):
    def make_score_row(row_id, label, timestamp):
        return (row_id, "m", "val", label, [0.2, 0.8], timestamp)

    job = monitoring.update_daily_accuracy
    with settings(spark, {"spark.sql.session.timeZone": "Asia/Tokyo"}):
        deliver(
            job,
            SCORE_SCHEMA,
            [
                make_score_row(1, 1, make_timestamp(1, 23)),
                make_score_row(2, 1, make_timestamp(30)),
            ],
        )
        daily_df = deliver(
            job,
            SCORE_SCHEMA,
            [
                make_score_row(1, 1, make_timestamp(1, 23)),
                make_score_row(3, 0, make_timestamp(1)),
            ],
        )
    expected = [(date(2025, 3, 1), 2, 1, 0.5), (date(2025, 3, 30), 1, 1, 1.0)]
    assert_rows_equal(daily_df.drop("model_name", "split"), expected)


def test_venue_type_promoted_from_other_bucket_includes_earlier_venues(spark, tmp_path):
    def ingest_venues(rows):
        model = IncrementalBillModel(VersionedFolder(spark, str(tmp_path)))
        model.deliver(spark.createDataFrame(rows, VENUES_SCHEMA))
        return model.medians()

    initial_rows = [
        (0, None, 500.0, "rare", None),
        *[(n, None, 1000.0, "7", None) for n in range(1, 100)],
    ]
    assert_rows_equal(ingest_venues(initial_rows), [("other", "", 100, 1000.0)])
    assert_rows_equal(ingest_venues(initial_rows), [("other", "", 100, 1000.0)])
    medians_df = ingest_venues([initial_rows[1], (100, None, 2000.0, "7", None)])
    assert_rows_equal(medians_df, [("other", "", 1, 500.0), ("7", "", 100, 1000.0)])
