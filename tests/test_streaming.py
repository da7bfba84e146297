"""Streaming results match batch results regardless of micro-batch boundaries, failures and replays.

Each test delivers a table in three parts and restarts the job for each. During the second part the
job is interrupted after its writes but before Spark commits the batch, so that batch is replayed.
"""

import json
from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import inline

from reelwright.operators.cells import decode_rows
from reelwright.operators.events import decode_events, rating_events
from reelwright.operators.factor_model import error_metrics
from reelwright.operators.popularity import avg_rating
from reelwright.plans import feed as feed_plans
from reelwright.plans import personal as personal_plans
from reelwright.plans import topic as topic_plans
from reelwright.plans import trends as trend_plans
from reelwright.plans.scoring import read_model
from reelwright.plans.sql_parts import COMPLETE_RATINGS
from reelwright.schemas import TABLE_SCHEMAS
from reelwright.sources.tables import read_file_stream, read_table, table_path
from reelwright.sources.topics import MESSAGE_SCHEMA, FolderTopic
from reelwright.sources.versioned import VersionedTable
from reelwright.streaming import (
    monitoring,
    personal,
    producers,
    runner,
    speed_layer,
    trending,
)
from reelwright.streaming.redeliveries import start_dropping_redeliveries
from reelwright.streaming.runner import StreamOptions
from reelwright.streaming.uptake import start_uptake, uptake_table
from tests.examples import MOVIES
from tests.odd_tables import START_TIME
from tests.support import (
    to_arrow_table,
    assert_matches_sql,
    assert_rows,
    run_sql,
    to_sorted_tuples,
    write_tables,
)

NUM_PARTS = 3


class IncrementalTableSources:
    """Streaming source directories that receive the tables in ``data_dir`` incrementally."""

    def __init__(self, spark, folder: Path, data_dir: str):
        self.spark = spark
        self.folder = folder
        self.data_dir = data_dir
        self.options = StreamOptions(self.path("checkpoint"))
        self.names, self.last_report = [], {}

    def path(self, name):
        return str(self.folder / name)

    def table(self, name):
        return read_table(self.spark, self.data_dir, name)

    def stream(self, name):
        self.names.append(name)
        (self.folder / name).mkdir()
        return read_file_stream(
            self.spark, self.path(name), TABLE_SCHEMAS[name], files_per_batch=1
        )

    def run(self, start, *args, stop=True):
        """Deliver each part, run the job launched by ``start``, and return the summed metrics."""
        totals = Counter()
        for part in range(NUM_PARTS):
            for name in self.names:
                rows = pq.read_table(table_path(self.data_dir, name))
                rows, part_size = (
                    rows.sort_by(rows.column_names[0]),
                    len(rows) // NUM_PARTS + 1,
                )
                pq.write_table(
                    rows.slice(part * part_size, part_size),
                    self.folder / name / f"{part}.parquet",
                )
            if part == 1 and stop:
                with pytest.MonkeyPatch.context() as patch, pytest.raises(
                    StreamingQueryException
                ):
                    patch.setattr(runner, "_report", interrupt)
                    start(*args, self.options).wait()
            self.last_report = start(*args, self.options).wait()
            totals.update(self.last_report)
        return dict(totals)

    def expect(self, result_df, sql):
        assert_matches_sql(result_df, sql, self.data_dir)

    def one_row(self, sql):
        return run_sql(sql, self.data_dir).to_pylist()[0]


def interrupt(*_, **__):
    raise InterruptedError


@pytest.fixture
def odd(spark, tmp_path, odd_dir):
    return IncrementalTableSources(spark, tmp_path, odd_dir)


def test_speed_layer(spark, odd):
    target = odd.path("target")
    source = FolderTopic(odd.path("topic_messages"))
    odd.stream("topic_messages")
    speed_layer.speed_view(spark, target).replace(odd.table("speed_rows"))
    counts = odd.run(speed_layer.start_speed_layer, source, odd.table("movies"), target)
    odd.expect(
        decode_rows(speed_layer.speed_view(spark, target).read()),
        personal_plans.SPEED_VIEW_SQL,
    )
    assert counts == odd.one_row(topic_plans.MESSAGE_COUNTS_SQL)
    assert (
        speed_layer.quarantine_table(spark, target).read().count()
        == counts["malformed"]
    )


def test_new_consumer_overwrites_existing_view_row_with_empty_list(
    spark, table, tmp_path, monkeypatch
):
    def consume(name, user, movies):
        payloads = [
            json.dumps({"userId": user, "movieId": movie, "rating": 5})
            for movie in movies
        ]
        messages = [
            (index, START_TIME, None, payload) for index, payload in enumerate(payloads)
        ]
        pq.write_table(
            to_arrow_table(messages, "topic_messages"), tmp_path / f"{name}.parquet"
        )
        source = FolderTopic(f"{tmp_path / name}.parquet")
        options = StreamOptions(str(tmp_path / name))
        speed_layer.start_speed_layer(
            source, table(MOVIES, "movies"), str(tmp_path), options
        ).wait()
        return speed_layer.speed_view(spark, str(tmp_path)).read()

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(speed_layer, "encode_rows", interrupt)
        consume("first", 0, [6])
    assert_rows(
        decode_rows(consume("first", 0, [6])),
        [("0", 1, 1, "Harbor Lights (1995)", 2.0)],
    )
    timestamp_cell = {
        "name": "rec:updated_at",
        "content": str(int(START_TIME.timestamp())),
    }
    assert_rows(consume("second", 0, [1, 2, 3, 4, 6, 7]), [("0", [timestamp_cell])])


def test_consumer_starting_from_latest_offset_skips_only_backlog(
    spark, table, tmp_path
):
    def publish(user):
        message = (
            user,
            START_TIME,
            None,
            json.dumps({"userId": user, "movieId": 6, "rating": 5}),
        )
        table([message], "topic_messages").write.mode("append").parquet(source.path)

    def start_consumer(trigger_interval):
        options = StreamOptions(str(tmp_path / "checkpoint"), trigger_interval)
        config = speed_layer.SpeedSettings(from_latest=True)
        return speed_layer.start_speed_layer(
            source, movies_df, str(tmp_path), options, config
        )

    source = FolderTopic(str(tmp_path / "topic"))
    movies_df = table(MOVIES, "movies")
    publish(1)
    query = start_consumer("100 milliseconds").query
    publish(2)
    query.processAllAvailable()
    query.stop()
    publish(3)
    start_consumer(None).wait()
    view_df = speed_layer.speed_view(spark, str(tmp_path)).read()
    assert_rows(view_df.select("row_key"), [("2",), ("3",)])


def test_user_profiles(spark, odd):
    target = personal.profiles_table(spark, odd.path("target"))
    messages_df = odd.stream("topic_messages")
    odd.run(personal.start_user_profiles, messages_df, odd.table("movies"), target)
    odd.expect(target.read(), personal_plans.USER_PROFILES_SQL)


def test_live_lists(spark, odd):
    target = personal.live_lists_table(spark, odd.path("target"))
    messages_df = odd.stream("topic_messages")
    odd.run(personal.start_live_lists, messages_df, odd.table("movies"), target)
    odd.expect(
        target.read().select("user_id", inline("entries")),
        personal_plans.LIVE_LISTS_SQL,
    )


def test_trending_evicts_state_outside_window(spark, odd):
    target = trending.trending_table(spark, odd.path("target"))
    messages_df = odd.stream("topic_messages")
    odd.run(trending.start_trending, messages_df, target)
    odd.expect(target.read(), trend_plans.TRENDING_LIST_SQL)
    state_rows = to_sorted_tuples(
        VersionedTable(
            spark, odd.options.state_path("window"), "received_sec long"
        ).read()
    )
    assert state_rows[-1][0] - state_rows[0][0] <= 21_600


def test_hourly_trends(spark, odd):
    target = trending.hourly_trends_table(spark, odd.path("target"))
    late_events = trending.late_events_table(spark, odd.path("late"))
    messages_df = odd.stream("topic_messages")
    odd.run(trending.start_hourly_trends, messages_df, target, late_events)
    odd.expect(target.read(), trend_plans.HOURLY_TRENDS_SQL)
    assert late_events.read().count() == target.read().agg(F.sum("late")).first()[0] > 0


def test_feed_trending(spark, odd):
    target = trending.trending_table(spark, odd.path("target"))
    lines_df = odd.stream("feed_lines")
    counts = odd.run(
        trending.start_feed_trending, lines_df, odd.table("movies"), target
    )
    expected_sql = f"SELECT * EXCLUDE poster_url FROM ({feed_plans.FEED_TRENDING_SQL})"
    odd.expect(target.read().drop("updated_at"), expected_sql)
    funnel = odd.one_row(
        f"SELECT seen, matched, in_window FROM ({feed_plans.FEED_FUNNEL_SQL})"
    )
    assert counts | {"in_window": odd.last_report["in_window"]} == funnel


def test_feed_trending_via_topic_matches_batch_result(spark, odd):
    topic = FolderTopic(odd.path("topic"))
    lines_df = odd.stream("feed_lines")
    movies_df = odd.table("movies")
    counts = odd.run(
        producers.start_feed_to_topic, lines_df, movies_df, topic, stop=False
    )
    assert counts == odd.one_row(
        f"SELECT seen, matched FROM ({feed_plans.FEED_FUNNEL_SQL})"
    )
    assert topic.read(spark).count() == counts["matched"]
    target = trending.trending_table(spark, odd.path("target"))
    trending.start_trending(
        topic.subscribe(spark), target, StreamOptions(odd.path("consumer"))
    ).wait()
    expected_sql = f"SELECT * EXCLUDE poster_url FROM ({feed_plans.FEED_TRENDING_SQL})"
    odd.expect(target.read().drop("updated_at"), expected_sql)


def test_rating_backfill(spark, odd):
    topic = FolderTopic(odd.path("topic"))
    ratings_df = odd.stream("ratings")
    counts = odd.run(producers.start_rating_backfill, ratings_df, topic, stop=False)
    events_df = rating_events(decode_events(topic.read(spark)))
    expected_sql = f"SELECT * EXCLUDE rated_at FROM ({COMPLETE_RATINGS})"
    odd.expect(events_df.drop("message_id", "received_at"), expected_sql)
    assert counts["published"] == events_df.select("message_id").distinct().count()
    assert counts["skipped"] == odd.table("ratings").count() - counts["published"] > 0


def test_published_ratings_are_keyed_by_user_and_have_exactly_five_fields(
    spark, odd_dir
):
    messages_df = topic_plans.publish_rating_events(spark, odd_dir)
    expected_sql = f"SELECT * EXCLUDE rated_at FROM ({COMPLETE_RATINGS})"
    assert_matches_sql(
        messages_df.select("user_id", "movie_id", "rating"), expected_sql, odd_dir
    )
    for key, payload, user, movie, rating, event_type in to_sorted_tuples(messages_df):
        body = json.loads(payload)
        assert (
            key == str(user)
            and event_type == "rating"
            and type(body.pop("timestamp")) is int
        )
        assert body == {
            "userId": user,
            "movieId": movie,
            "rating": rating,
            "event_type": "rating",
        }


def test_hot_pages_detected_when_cardinality_exceeds_sketch_capacity(spark, tmp_path):
    # Hot, Warm and Mild get 1/3, 1/150 and 1/300 of the edits; every other page is edited once.
    def get_title(index):
        matches = {
            "Hot": index % 3 == 0,
            "Warm": index % 150 == 1,
            "Mild": index % 300 == 2,
        }
        return next(
            (title for title, is_match in matches.items() if is_match), f"Page {index}"
        )

    edit = {"wiki": "enwiki", "namespace": 0, "type": "edit"}
    lines = [
        (n, START_TIME, "data: " + json.dumps(edit | {"title": get_title(n)}))
        for n in range(60_000)
    ]
    feed = IncrementalTableSources(
        spark, tmp_path, write_tables(tmp_path / "data", feed_lines=lines)
    )
    target = trending.hot_pages_table(spark, feed.path("target"))
    lines_df = feed.stream("feed_lines")
    feed.run(trending.start_hot_pages, lines_df, target)
    expected = [
        ("Hot", pytest.approx(20_000, abs=60), 60_000),
        ("Warm", pytest.approx(400, abs=60), 60_000),
    ]
    assert to_sorted_tuples(target.read()) == expected


def test_counters(spark, odd):
    target = monitoring.counters_table(spark, odd.path("target"))
    messages_df = odd.stream("topic_messages")
    odd.run(monitoring.start_counters, messages_df, target)
    odd.expect(target.read(), topic_plans.MESSAGE_COUNTS_SQL)


def test_movie_totals(spark, odd):
    target = monitoring.movie_totals_table(spark, odd.path("target"))
    messages_df = odd.stream("topic_messages")
    odd.run(monitoring.start_movie_totals, messages_df, odd.table("ratings"), target)
    totals_df = target.read().select(
        "movie_id", "num_ratings", "live_ratings", avg_rating()
    )
    odd.expect(totals_df, topic_plans.FRESH_MOVIE_STATS_SQL)


def test_model_error(spark, odd):
    target = monitoring.model_error_table(spark, odd.path("target"))
    messages_df = odd.stream("topic_messages")
    model = read_model(spark, odd.data_dir)
    odd.run(monitoring.start_model_error, messages_df, model, target)
    hourly_df = target.read().withColumnRenamed("num_ratings", "num_events")
    hourly_df = hourly_df.select("hour_start", "num_events", "scored", *error_metrics())
    odd.expect(hourly_df, topic_plans.HOURLY_MODEL_ERROR_SQL)


def test_uptake(spark, odd):
    target = uptake_table(spark, odd.path("target"))
    streams = odd.stream("page_requests"), odd.stream("topic_messages")
    odd.run(start_uptake, *streams, odd.table("batch_lists"), target)
    odd.expect(target.read(), topic_plans.UPTAKE_SQL)


def test_deduplicates_redelivered_messages(spark, odd):
    sink = VersionedTable(spark, odd.path("target"), MESSAGE_SCHEMA)
    messages_df = odd.stream("topic_messages")
    counts = odd.run(start_dropping_redeliveries, messages_df, sink)
    odd.expect(sink.read().drop("received_at"), topic_plans.DEDUPLICATED_MESSAGES_SQL)
    num_kept = sink.read().count()
    assert counts == {
        "kept": num_kept,
        "dropped": odd.table("topic_messages").count() - num_kept,
    }
