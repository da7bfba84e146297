"""Command-line interface with one subcommand per job.

A STORE is a folder or a jdbc: URL. A TOPIC is a folder or kafka://host:port/name. Secrets come from
environment variables: REELWRIGHT_DB_USER, REELWRIGHT_DB_PASSWORD and REELWRIGHT_POSTER_KEY.
"""

import json
import logging
import os
from argparse import ArgumentParser, Namespace, RawDescriptionHelpFormatter
from collections.abc import Callable, Sequence
from dataclasses import fields, is_dataclass
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession

from reelwright.jobs import batch_views, ingest, posters, publishing
from reelwright.jobs.batch_views import BatchSettings
from reelwright.jobs.pages import build_pages
from reelwright.jobs.posters import PosterSettings
from reelwright.jobs.reports import build_reports
from reelwright.operators import ratings
from reelwright.operators.feed import WIKI
from reelwright.operators.pages import Views
from reelwright.operators.popularity import MIN_RATING_COUNT
from reelwright.schemas import TABLE_SCHEMAS
from reelwright.session import build_session
from reelwright.sources.csv_files import (
    read_catalog,
    read_ratings,
    stream_ratings,
    write_ratings,
)
from reelwright.sources.poster_service import PosterService, http_service
from reelwright.sources.stores import FolderStore, JdbcStore, Store
from reelwright.sources.tables import read_file_stream, read_line_stream
from reelwright.sources.topics import FolderTopic, KafkaTopic, Topic
from reelwright.streaming import producers, trending
from reelwright.streaming.runner import StreamOptions
from reelwright.streaming.speed_layer import (
    SpeedSettings,
    speed_view,
    start_speed_layer,
)

Command = Callable[[SparkSession, Namespace], dict | None]

_CLI_OPTIONS = {
    "ratings": {
        "required": True,
        "help": "ratings as Parquet, or as CSV if named *.csv",
    },
    "catalog": {
        "required": True,
        "help": "the catalog as Parquet, or as CSV if named *.csv",
    },
    "links": {
        "required": True,
        "help": "the links as Parquet, or as CSV if named *.csv",
    },
    "lines": {"required": True, "help": "Parquet table of delivered rating lines"},
    "requests": {"required": True, "help": "Parquet table of page requests"},
    "feed": {
        "required": True,
        "help": "folder of feed lines, or a Kafka TOPIC that carries them",
    },
    "text": {
        "action": "store_true",
        "help": "the feed's files are plain text, not Parquet",
    },
    "topic": {"required": True, "help": "TOPIC of rating and trend messages"},
    "lake": {"required": True, "help": "folder of the lake's tables"},
    "views": {"required": True, "help": "STORE of the batch views"},
    "serving": {"required": True, "help": "STORE that pages are served from"},
    "output": {"required": True, "help": "where the result goes"},
    "work": {"required": True, "help": "folder that the job keeps between runs"},
    "checkpoint": {
        "required": True,
        "help": "folder for the stream's position and state",
    },
    "service_url": {"required": True, "help": "poster service URL with {id} and {key}"},
    "interval": {
        "help": "time between batches, like '30 seconds'; without it, catch up and end"
    },
    "batch_limit": {"type": int, "help": "most files, or Kafka messages, in one batch"},
    "model": {"help": "save the model here"},
    "speed": {"help": "output folder of the speed layer"},
    "wiki": {"default": WIKI, "help": "the wiki whose edits count"},
    "rows": {"type": int, "default": ratings.SAMPLE_ROWS, "help": "rows in the sample"},
    "per_user": {
        "type": int,
        "default": ratings.HISTORY_LENGTH,
        "help": "movies kept per user",
    },
    "floor": {
        "type": int,
        "default": MIN_RATING_COUNT,
        "help": "ratings needed to be popular",
    },
}

_STREAMING_OPTIONS = ("checkpoint", "interval", "batch_limit")

_COMMANDS: list[tuple[Command, tuple[str | type, ...]]] = []


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job and print its report as JSON. Failures propagate as exceptions."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("reelwright").setLevel(logging.INFO)
    report = args.run(build_session(f"reelwright {args.command}"), args)
    if report is not None:
        print(json.dumps(report))


def _register_command(*options: str | type) -> Callable[[Command], Command]:
    """Register a subcommand. A settings dataclass in ``options`` expands to one flag per field."""

    def register(handler: Command) -> Command:
        _COMMANDS.append((handler, options))
        return handler

    return register


@_register_command("catalog", "lake")
def load_catalog(spark: SparkSession, args: Namespace) -> dict:
    """Load the catalog file into the lake."""
    return {
        "movies": ingest.ingest_catalog(
            args.catalog, FolderStore(spark, args.lake)
        ).count()
    }


@_register_command("links", "lake")
def load_links(spark: SparkSession, args: Namespace) -> dict:
    """Load the links file into the lake."""
    return {
        "links": ingest.ingest_links(args.links, FolderStore(spark, args.lake)).count()
    }


@_register_command("lines", "lake")
def load_ratings(spark: SparkSession, args: Namespace) -> dict:
    """Append incoming rating lines to the lake and quarantine invalid ones."""
    lines = _table(spark, args.lines, "rating_lines")
    return ingest.ingest_rating_lines(lines, FolderStore(spark, args.lake))


@_register_command("lines", "ratings", "lake")
def merge_ratings(spark: SparkSession, args: Namespace) -> dict:
    """Upsert incoming rating lines into the latest ratings table."""
    lines = _table(spark, args.lines, "rating_lines")
    stored_ratings = read_ratings(spark, args.ratings)
    merged = ingest.merge_rating_lines(
        lines, stored_ratings, FolderStore(spark, args.lake)
    )
    return dict(merged.groupBy("action").count().collect())


@_register_command("ratings", "output", "rows")
def sample(spark: SparkSession, args: Namespace) -> None:
    """Write a small CSV sample of the ratings for a test run."""
    write_ratings(
        ratings.sample_ratings(read_ratings(spark, args.ratings), args.rows),
        args.output,
    )


@_register_command("ratings", "catalog", "views", "model", BatchSettings)
def retrain(spark: SparkSession, args: Namespace) -> dict:
    """Train the model, then overwrite and validate the four batch views."""
    views = _create_store(spark, args.views)
    settings = _settings_from_args(BatchSettings, args)
    return batch_views.daily_retrain(
        args.ratings, args.catalog, views, settings, args.model
    )


@_register_command("ratings", "views", "per_user")
def history(spark: SparkSession, args: Namespace) -> dict:
    """Rebuild the history of top-rated movies for users who have recommendations."""
    return batch_views.build_history(
        args.ratings, _create_store(spark, args.views), length=args.per_user
    )


@_register_command("views", "links", "service_url", "work", PosterSettings)
def fetch_posters(spark: SparkSession, args: Namespace) -> dict:
    """Fetch missing posters from the remote service into the movies view."""
    views = _create_store(spark, args.views)
    settings = _settings_from_args(PosterSettings, args)
    _, counts = posters.enrich_posters(
        views, args.links, _create_poster_service(args), args.work, settings
    )
    return counts


@_register_command("views", "serving")
def publish(spark: SparkSession, args: Namespace) -> dict:
    """Copy the batch views and the history into the serving store."""
    stores = _create_store(spark, args.views), _create_store(spark, args.serving)
    return publishing.publish_views(*stores, publishing.SERVING_TABLES)


@_register_command(
    "ratings",
    "catalog",
    "links",
    "service_url",
    "work",
    "serving",
    BatchSettings,
    PosterSettings,
)
def retrain_to_serving(spark: SparkSession, args: Namespace) -> dict:
    """Retrain, build the history, fetch posters and publish."""
    inputs = args.ratings, args.catalog, args.links, _create_poster_service(args)
    settings = _settings_from_args(BatchSettings, args), _settings_from_args(
        PosterSettings, args
    )
    return publishing.retrain_and_publish(
        *inputs, args.work, _create_store(spark, args.serving), *settings
    )


@_register_command("ratings", "catalog", "output", "floor")
def reports(spark: SparkSession, args: Namespace) -> None:
    """Rebuild the three report datasets."""
    build_reports(
        args.ratings, args.catalog, _create_store(spark, args.output), args.floor
    )


@_register_command("requests", "serving", "speed", "output")
def pages(spark: SparkSession, args: Namespace) -> None:
    """Build the pages, API responses and search results for a table of requests."""
    speed_df = speed_view(spark, args.speed).read() if args.speed else None
    views = Views.load(_create_store(spark, args.serving), speed_df)
    build_pages(
        _table(spark, args.requests, "page_requests"),
        views,
        _create_store(spark, args.output),
    )


@_register_command("topic", "catalog", "output", *_STREAMING_OPTIONS, SpeedSettings)
def speed_layer(spark: SparkSession, args: Namespace) -> dict:
    """Consume the topic into the speed view. A new Kafka consumer starts at the latest offset."""
    movies = read_catalog(spark, args.catalog)
    settings = _settings_from_args(SpeedSettings, args)
    source = _create_topic(args.topic, args.batch_limit)
    return start_speed_layer(
        source, movies, args.output, _build_stream_options(args), settings
    ).wait()


@_register_command("feed", "text", "catalog", "topic", "wiki", *_STREAMING_OPTIONS)
def feed_to_topic(spark: SparkSession, args: Namespace) -> dict:
    """Publish a trend message for each edit of a catalog movie's page."""
    sources_and_sink = (
        _read_line_stream(spark, args),
        read_catalog(spark, args.catalog),
        _create_topic(args.topic),
    )
    return producers.start_feed_to_topic(
        *sources_and_sink, _build_stream_options(args), args.wiki
    ).wait()


@_register_command("feed", "text", "catalog", "output", "wiki", *_STREAMING_OPTIONS)
def feed_trending(spark: SparkSession, args: Namespace) -> dict:
    """Update the trending list directly from the change feed."""
    inputs = _read_line_stream(spark, args), read_catalog(spark, args.catalog)
    target = trending.trending_table(spark, args.output)
    return trending.start_feed_trending(
        *inputs, target, _build_stream_options(args), args.wiki
    ).wait()


@_register_command("ratings", "topic", "checkpoint", "interval")
def backfill_topic(spark: SparkSession, args: Namespace) -> dict:
    """Publish stored ratings to the topic."""
    ratings_stream = stream_ratings(spark, args.ratings)
    return producers.start_rating_backfill(
        ratings_stream, _create_topic(args.topic), _build_stream_options(args)
    ).wait()


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        "reelwright", description=__doc__, formatter_class=RawDescriptionHelpFormatter
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for handler, options in _COMMANDS:
        subparser = subparsers.add_parser(
            _to_kebab_case(handler.__name__), help=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option in options:
            if is_dataclass(option):
                _add_settings_arguments(subparser, option)
            else:
                subparser.add_argument(
                    f"--{_to_kebab_case(option)}", **_CLI_OPTIONS[option]
                )
    return parser


def _add_settings_arguments(parser: ArgumentParser, settings_cls: type) -> None:
    for field in fields(settings_cls):
        flag = f"--{_to_kebab_case(field.name)}"
        field_type = field.type
        default = field.default
        if is_dataclass(field_type):
            _add_settings_arguments(parser, field_type)
        elif field_type is bool:
            parser.add_argument(flag, action="store_true")
        else:
            parser.add_argument(
                flag, type=field_type, default=default, help=f"default: {default}"
            )


def _settings_from_args(settings_cls: type, args: Namespace):
    values = [
        (
            _settings_from_args(field.type, args)
            if is_dataclass(field.type)
            else getattr(args, field.name)
        )
        for field in fields(settings_cls)
    ]
    return settings_cls(*values)


def _to_kebab_case(name: str) -> str:
    return name.replace("_", "-")


def _table(spark: SparkSession, path: str, name: str) -> DataFrame:
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(path)


def _create_store(spark: SparkSession, location: str) -> Store:
    if not location.startswith("jdbc:"):
        return FolderStore(spark, location)
    credentials = {
        name: os.environ.get(f"REELWRIGHT_DB_{name.upper()}")
        for name in ("user", "password")
    }
    return JdbcStore(
        spark, location, {name: value for name, value in credentials.items() if value}
    )


def _create_topic(location: str, batch_limit: int | None = None) -> Topic:
    url = urlsplit(location)
    if url.scheme != "kafka":
        return FolderTopic(location, batch_limit)
    kafka_options = {"maxOffsetsPerTrigger": str(batch_limit)} if batch_limit else {}
    return KafkaTopic(url.netloc, url.path.lstrip("/"), options=kafka_options)


def _read_line_stream(spark: SparkSession, args: Namespace) -> DataFrame:
    source = _create_topic(args.feed, args.batch_limit)
    if args.text:
        return read_line_stream(spark, args.feed, args.batch_limit)
    if isinstance(source, FolderTopic):
        return read_file_stream(
            spark, args.feed, TABLE_SCHEMAS["feed_lines"], args.batch_limit
        )
    return source.subscribe(spark).withColumnsRenamed(
        {"message_id": "line_id", "payload": "line"}
    )


def _create_poster_service(args: Namespace) -> PosterService:
    return http_service(args.service_url, os.environ.get("REELWRIGHT_POSTER_KEY", ""))


def _build_stream_options(args: Namespace) -> StreamOptions:
    return StreamOptions(args.checkpoint, args.interval)
