"""Tests for micro-batch processing and restart recovery in streaming jobs, using synthetic reviews and requests."""

from __future__ import annotations

import json
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql.functions import col, spark_partition_id

from nearkin import Corpus, LatentModel
from nearkin.sources.tables import SCHEMAS
from nearkin.streaming.job import StreamJob
from nearkin.streaming.requests import suggest_per_session
from nearkin.streaming.reviews import count_documents, maintain_latest_reviews
from tests.compare import assert_rows_equal
from tests.test_operators import create_no_broadcast_session

START_TIME = datetime(2024, 1, 1, tzinfo=timezone.utc)


class FileStreamSource:
    """A streaming source backed by a Parquet directory that tests append batches to."""

    def __init__(self, spark, input_dir, table_name):
        input_dir.mkdir()
        self.spark = spark
        self.folder = str(input_dir)
        self.schema = SCHEMAS[table_name]
        self.stream = spark.readStream.schema(self.schema).parquet(self.folder)

    def receive(self, *rows):
        timestamped_rows = [
            (row_id, START_TIME + timedelta(minutes=offset), *fields)
            for row_id, offset, *fields in rows
        ]
        self.spark.createDataFrame(timestamped_rows, self.schema).coalesce(
            1
        ).write.parquet(self.folder, mode="append")


@pytest.fixture
def lines(spark, tmp_path):
    return FileStreamSource(spark, tmp_path / "inbox", "review_lines")


def to_json_line(**fields):
    return json.dumps(fields)


def test_latest_reviews_handle_late_data_restart_and_compaction(
    lines, tmp_path, stop_before_publishing
):
    job = maintain_latest_reviews(lines.stream, f"{tmp_path}/job")
    job.tables.compact_every = 2

    def process_and_read_reviews():
        return job.catch_up().read("reviews").select("review_id", "text", "n_lines")

    lines.receive(
        (1, 10, to_json_line(review_id="r1", text="second")), (2, 0, "cut off {")
    )
    assert_rows_equal(process_and_read_reviews(), [("r1", "second", 1)])
    lines.receive(
        (3, 5, to_json_line(review_id="r1", text="first, but late")),
        (4, 0, to_json_line(text="no id")),
    )
    assert_rows_equal(process_and_read_reviews(), [("r1", "second", 2)])
    lines.receive(
        (5, 10, to_json_line(review_id="r1")),
        (6, 0, to_json_line(review_id="r2", text="other")),
    )
    with stop_before_publishing(job.tables.store.folder(2)):
        job.catch_up()
    assert_rows_equal(process_and_read_reviews(), [("r1", None, 3), ("r2", "other", 1)])
    lines.receive((7, 0, to_json_line(review_id="r2", text="other")))
    assert_rows_equal(process_and_read_reviews(), [("r1", None, 3), ("r2", "other", 2)])
    assert job.tables.store.latest().facts["last_whole"] == 2
    assert_rows_equal(
        job.tables.read("quarantine").drop("line"),
        [(2, "bad_line"), (4, "no_review_id")],
    )


def test_batch_replayed_after_commit_is_not_double_counted(
    spark, lines, tmp_path, monkeypatch
):
    documents_df = spark.createDataFrame(
        [("QV", "b1", ""), ("QV", "b2", "")],
        "corpus string, doc_id string, text string",
    )
    job = count_documents(
        lines.stream, Corpus(documents_df, documents_df), f"{tmp_path}/job"
    )
    original_commit = job.tables.commit

    def commit_then_fail(batch_id, tables):
        original_commit(batch_id, tables)
        raise InterruptedError("stopped by the test")

    lines.receive((1, 0, to_json_line(business_id="b1", text="pizza pizza")))
    with monkeypatch.context() as patcher, pytest.raises(
        Exception, match="stopped by the test"
    ):
        patcher.setattr(job.tables, "commit", commit_then_fail)
        job.catch_up()
    lines.receive(
        (2, 0, to_json_line(business_id="b1", text="pizza pasta")),
        (3, 0, to_json_line(business_id="b2")),
    )
    assert_rows_equal(
        job.catch_up().read("counts"),
        [("QV", None, 2), ("QV", "pizza", 1), ("QV", "pasta", 1)],
    )


def test_skewed_join_key_is_spread_across_shuffle_partitions_without_broadcast(
    spark, tmp_path
):
    session = create_no_broadcast_session(spark, is_adaptive=False)
    session.conf.set("spark.sql.shuffle.partitions", 40)
    source = FileStreamSource(session, tmp_path / "inbox", "review_lines")
    source.receive(*((line_id, 0, "hot") for line_id in range(800)))
    documents_df = session.createDataFrame(
        [("QV", "hot", "")], "corpus string, doc_id string, text string"
    )
    joined_df = Corpus(documents_df, documents_df).per_corpus(
        source.stream.select("line_id", col("line").alias("doc_id"))
    )
    partition_counts_df = (
        joined_df.select(spark_partition_id().alias("task")).groupBy("task").count()
    )
    job = StreamJob(
        partition_counts_df, f"{tmp_path}/job", lambda batch_df, _: {"loads": batch_df}
    )
    partition_counts = dict(job.catch_up().read("loads").collect())
    assert (
        sum(partition_counts.values()) == 800
        and max(partition_counts.values()) < 200
        and max(partition_counts) >= 20
    )


def test_late_request_merges_two_sessions(spark, tmp_path):
    texts = [
        ("pizza", "pizza"),
        ("sushi", "sushi"),
        ("both", "pizza sushi"),
        ("pizzeria", "pizza"),
        ("bar", "sushi"),
    ]
    documents_df = spark.createDataFrame(
        [("QV", *row) for row in texts], "corpus string, doc_id string, text string"
    )
    model = LatentModel.fit(Corpus(documents_df, documents_df))
    source = FileStreamSource(spark, tmp_path / "inbox", "rec_requests")
    job = suggest_per_session(source.stream, model, f"{tmp_path}/job")

    def process_and_read_sessions():
        return (
            job.catch_up()
            .read("sessions")
            .select("first_request_id", "n_requests", "business_id")
        )

    source.receive(
        (2, 0, "ann", "QV", "pizza"),
        (1, 60, "ann", "QV", "sushi"),
        (3, 0, "bob", "QV", "unlisted"),
    )
    assert_rows_equal(
        process_and_read_sessions(), [(2, 1, "pizzeria"), (1, 1, "bar"), (3, 1, None)]
    )
    source.receive((4, 30, "ann", "QV", None), (2, 0, "ann", "QV", "pizza"))
    assert_rows_equal(process_and_read_sessions(), [(2, 3, "both"), (3, 1, None)])
