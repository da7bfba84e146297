"""End-to-end CLI tests, from file ingestion to page serving."""

import json

import pytest

from reelwright import cli
from reelwright.sources.poster_service import recorded_service
from reelwright.sources.stores import FolderStore
from reelwright.sources.tables import read_table, table_path
from reelwright.sources.topics import KafkaTopic
from reelwright.streaming.trending import trending_table

INPUT_TABLES = {
    "ratings": "ratings",
    "catalog": "movies",
    "links": "movie_links",
    "lines": "rating_lines",
    "requests": "page_requests",
    "feed": "feed_lines",
}


@pytest.fixture
def run(spark, odd_dir, capsys):
    """Yield a helper that runs a CLI command with inputs and options and parses its JSON output."""
    original_time_zone = spark.conf.get("spark.sql.session.timeZone")

    def run_command(name, *inputs, **options):
        options |= {
            option: table_path(odd_dir, INPUT_TABLES[option]) for option in inputs
        }
        cli.main(
            [
                name,
                *[
                    f"--{key.replace('_', '-')}={value}"
                    for key, value in options.items()
                ],
            ]
        )
        return json.loads(capsys.readouterr().out or "null")

    yield run_command
    spark.conf.set("spark.sql.session.timeZone", original_time_zone)


def test_ingest_commands_load_data_lake(run, tmp_path):
    assert run("load-catalog", "catalog", lake=tmp_path) == {"movies": 45}
    assert run("load-links", "links", lake=tmp_path)["links"] > 0
    assert run("load-ratings", "lines", lake=tmp_path) == {
        "accepted": 152,
        "quarantined": 13,
    }
    action_counts = run("merge-ratings", "lines", "ratings", lake=tmp_path)
    assert set(action_counts) == {"inserted", "updated", "kept"}


def test_pipeline_from_csv_sample_to_served_pages(
    spark, run, odd_dir, database, tmp_path, monkeypatch
):
    sample_path, views_dir, topic_dir, speed_dir = (
        tmp_path / name for name in ("sample.csv", "views", "topic", "speed")
    )
    run("sample", "ratings", output=sample_path, rows=3000)
    metrics = run(
        "retrain",
        "catalog",
        ratings=sample_path,
        views=views_dir,
        rank=2,
        iterations=1,
        popularity_floor=5,
    )
    assert (metrics["num_ratings"], metrics["als_rank"]) == (3000, 2)
    history_counts = run("history", ratings=sample_path, views=views_dir, per_user=2)
    assert history_counts["history_rows"] == 2 * history_counts["history_users"] > 0

    responses_df = read_table(spark, odd_dir, "poster_replies")
    monkeypatch.setattr(
        cli, "http_service", lambda url, key: recorded_service(responses_df)
    )
    poster_counts = run(
        "fetch-posters",
        "links",
        views=views_dir,
        service_url="unused",
        work=tmp_path / "work",
    )
    assert poster_counts["posters_found"] > 0
    assert run("publish", views=views_dir, serving=database.url)["stats"] == 6

    producer_counts = run(
        "backfill-topic",
        ratings=sample_path,
        topic=topic_dir,
        checkpoint=tmp_path / "producer",
    )
    consumer_counts = run(
        "speed-layer",
        "catalog",
        topic=topic_dir,
        output=speed_dir,
        checkpoint=tmp_path / "consumer",
    )
    assert consumer_counts["rating_events"] == producer_counts["published"] > 0

    run(
        "pages",
        "requests",
        serving=database.url,
        speed=speed_dir,
        output=tmp_path / "pages",
    )
    pages_df = FolderStore(spark, str(tmp_path / "pages")).read("recommend_pages")
    assert {row.section for row in pages_df.collect()} == {
        "history",
        "batch",
        "live",
        "popular",
    }


def test_feed_jobs_and_reports(spark, run, tmp_path):
    inputs = "feed", "catalog"
    trending_counts = run(
        "feed-trending",
        *inputs,
        output=tmp_path / "trending",
        checkpoint=tmp_path / "a",
    )
    topic_counts = run(
        "feed-to-topic", *inputs, topic=tmp_path / "topic", checkpoint=tmp_path / "b"
    )
    assert (
        0 < trending_counts.pop("in_window") <= trending_counts["matched"]
        and topic_counts == trending_counts
    )
    assert trending_table(spark, str(tmp_path / "trending")).read().count() > 0
    run("reports", "ratings", "catalog", output=tmp_path / "reports", floor=1)
    assert (
        FolderStore(spark, str(tmp_path / "reports")).read("popular_report").count()
        == 15
    )


def test_kafka_url_creates_consumer_at_latest_offset():
    topic = cli._create_topic("kafka://a:9092,b:9092/events")
    assert topic == KafkaTopic("a:9092,b:9092", "events", "latest")
