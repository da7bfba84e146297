"""Tests that streaming state is never evicted and each micro-batch reads only the state it needs."""

import json
import os
from datetime import timedelta

import pyarrow.parquet as pq
import pytest

from reelwright.schemas import TABLE_SCHEMAS
from reelwright.sources.tables import read_file_stream, read_line_stream
from reelwright.sources.topics import MESSAGE_SCHEMA, from_kafka_records
from reelwright.sources.versioned import KeyedTable, VersionedTable
from reelwright.streaming import personal, trending
from reelwright.streaming.redeliveries import start_dropping_redeliveries
from reelwright.streaming.runner import StreamOptions
from reelwright.streaming.uptake import start_uptake, uptake_table
from tests.examples import MOVIES
from tests.odd_tables import START_TIME
from tests.support import to_arrow_table, assert_rows, count_rows_scanned


class FileStreamSource:
    """Directory-backed streaming source that reads one file per micro-batch, in write order."""

    def __init__(self, spark, folder, schema):
        folder.mkdir()
        self.folder = folder
        self.schema = schema
        self.delivered = 0
        self.stream = read_file_stream(
            spark, str(folder), TABLE_SCHEMAS.get(schema, schema), 1
        )

    def deliver(self, rows):
        self.delivered += 1
        path = self.folder / f"{self.delivered}.parquet"
        pq.write_table(to_arrow_table(rows, self.schema), path)
        os.utime(path, (0, START_TIME.timestamp() + self.delivered))


def after(**duration):
    return START_TIME + timedelta(**duration)


def rating(message_id, received_at, user_id, movie_id):
    payload = json.dumps({"userId": user_id, "movieId": movie_id, "rating": 5})
    return message_id, received_at, str(user_id), payload


@pytest.fixture
def topic(spark, tmp_path):
    return FileStreamSource(spark, tmp_path / "topic", "topic_messages")


@pytest.fixture
def options(tmp_path):
    return StreamOptions(str(tmp_path / "checkpoint"), state_partitions=2)


@pytest.mark.parametrize("batch_size", [20, 1])
def test_deduplicates_redeliveries_after_nine_day_timestamp_jump(
    spark, topic, options, batch_size
):
    days = [0, *[9] * 17, 0, 6]
    payloads = ["first", *map(str, range(17)), "first", "0"]
    messages = [
        (n, after(days=days[n], minutes=n), None, payloads[n]) for n in range(20)
    ]
    for batch_start in range(0, 20, batch_size):
        topic.deliver(messages[batch_start : batch_start + batch_size])
        # Restart the job just before and just after the first compaction.
        if batch_start + batch_size in (16, 17, 20):
            sink = VersionedTable(spark, options.state_path("sink"), MESSAGE_SCHEMA)
            start_dropping_redeliveries(topic.stream, sink, options).wait()
    assert_rows(sink.read().select("message_id"), [(n,) for n in range(20) if n != 18])
    assert len(sink.folders()) <= 16


@pytest.mark.parametrize("batch_size", [20, 1])
def test_uptake_joins_records_arriving_days_late(
    spark, table, tmp_path, topic, options, batch_size
):
    days = [0, 9, 0, 6, *range(10, 26)]
    requests = [(n, after(days=days[n]), "/recommend", n, None) for n in range(19)]
    requests.append(requests[0])
    # Ratings arrive in the reverse order of their requests.
    messages = [
        rating(n, after(days=days[19 - n], hours=1), 19 - n, 6) for n in range(20)
    ]
    request_source = FileStreamSource(spark, tmp_path / "requests", "page_requests")
    recommendations_df = table(
        [(user_id, 3, 6, None, None) for user_id in range(20)], "batch_lists"
    )
    for batch_start in range(0, 20, batch_size):
        request_source.deliver(requests[batch_start : batch_start + batch_size])
        topic.deliver(messages[batch_start : batch_start + batch_size])
        if batch_start + batch_size in (17, 20):
            target = uptake_table(spark, str(tmp_path / "pairs"))
            start_uptake(
                request_source.stream, topic.stream, recommendations_df, target, options
            ).wait()
    assert_rows(target.read(), [(n, 19 - n, n, 6, 3, 5.0) for n in range(19)])


def test_small_batch_scan_stays_bounded_as_profile_count_grows(
    spark, table, tmp_path, topic, options
):
    def measure_batch_scan(user_ids):
        topic.deliver([rating(0, START_TIME, user_id, 1) for user_id in user_ids])
        job = personal.start_user_profiles(
            topic.stream, table(MOVIES, "movies"), target, options
        )
        job.wait()
        return count_rows_scanned(spark, job.query.runId)

    target = personal.profiles_table(spark, str(tmp_path / "profiles"))
    rows_scanned = [
        measure_batch_scan(user_ids)
        for user_ids in (range(2000), [5, 900], range(20_000), [5, 900])
    ]
    assert 0 < rows_scanned[3] <= 1.5 * rows_scanned[1] < 200
    assert target.read().filter("user_id = 900").first().weights == [8.0, 8.0]


def test_key_lookup_scan_stays_bounded_as_table_grows(spark, table, tmp_path):
    def measure_lookup_scan(num_rows):
        totals = KeyedTable(
            spark, str(tmp_path / str(num_rows)), "key long, value long", ["key"]
        )
        totals.replace(spark.range(num_rows).selectExpr("id AS key", "1 AS value"))
        spark.sparkContext.setJobGroup(f"lookup in {num_rows}", "one small batch")
        updated_df = totals.add(
            table(
                [(7, 1), (num_rows // 2, 1), (num_rows - 1, 1)], "key long, value long"
            )
        )
        spark.sparkContext.setJobGroup("tests", "everything else")
        assert_rows(updated_df.select("value"), [(2,)] * 3)
        return count_rows_scanned(spark, f"lookup in {num_rows}")

    assert (
        0
        < measure_lookup_scan(2_000_000)
        <= 1.5 * measure_lookup_scan(200_000)
        < 20_000
    )


def test_user_profiles_support_genres_added_between_runs(
    spark, table, tmp_path, topic, options
):
    def process_rating(movie_id, genres):
        topic.deliver([rating(0, START_TIME, 1, movie_id)])
        movies_df = table([*MOVIES, (8, "New", genres, None)], "movies")
        personal.start_user_profiles(topic.stream, movies_df, target, options).wait()

    target = personal.profiles_table(spark, str(tmp_path / "profiles"))
    process_rating(6, None)
    process_rating(8, "Anime|Comedy")
    assert_rows(target.read(), [(1, 2, [6, 8], ["Comedy", "Anime"], [4.0, 2.0])])
    with pytest.raises(ValueError, match="new checkpoint"):
        process_rating(8, "|".join(map(str, range(personal.SPARE_GENRE_SLOTS))))


def test_trending_breaks_ties_by_arrival_across_skewed_kafka_partitions(
    spark, tmp_path, options
):
    def make_record(movie_id, partition, offset, second):
        payload = {
            "movieId": movie_id,
            "event_type": "trending",
            "title": f"at {second}",
        }
        return (
            None,
            json.dumps(payload).encode(),
            partition,
            offset,
            after(seconds=second),
        )

    schema = (
        "key binary, value binary, partition int, offset bigint, timestamp timestamp"
    )
    source = FileStreamSource(spark, tmp_path / "records", schema)
    source.deliver([make_record(1, 0, 2**45, 100), make_record(2, 1, 3, 200)])
    source.deliver([make_record(2, 0, 2**45 + 1, 300), make_record(1, 1, 4, 400)])
    target = trending.trending_table(spark, str(tmp_path / "trending"))
    trending.start_trending(from_kafka_records(source.stream), target, options).wait()
    result_df = target.read().select("rank_pos", "movie_id", "title")
    assert_rows(result_df, [(1, 1, "at 400"), (2, 2, "at 300")])


def test_feed_job_reads_text_files_and_reports_window_metrics(
    spark, table, tmp_path, options
):
    edit = {"wiki": "enwiki", "namespace": 0, "type": "edit"}
    titles_by_hour = {
        0: ["Zero Hour", "Nothing"],
        7: ["Star Drift (2010 film)", "Harbor Lights"],
    }
    (tmp_path / "feed").mkdir()
    for hour, titles in titles_by_hour.items():
        path = tmp_path / "feed" / f"{hour}.txt"
        events = [
            f"event: message\r\ndata: {json.dumps(edit | {'title': t})}\n"
            for t in titles
        ]
        path.write_bytes("\n".join(events).encode())
        os.utime(path, (0, after(hours=hour).timestamp()))
    lines_df = read_line_stream(spark, str(tmp_path / "feed"), files_per_batch=1)
    target = trending.trending_table(spark, str(tmp_path / "trending"))
    metrics = trending.start_feed_trending(
        lines_df, table(MOVIES, "movies"), target, options
    ).wait()
    assert metrics == {"seen": 4, "matched": 3, "in_window": 2}
    assert_rows(target.read().select("rank_pos", "movie_id"), [(1, 7), (2, 1)])
