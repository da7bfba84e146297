"""Ingest incoming files and archived messages into the data lake."""

import logging

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import col, lit

from reelwright.distribution.partitioning import filter_by_keys
from reelwright.operators.events import (
    MALFORMED,
    decode_events,
    event_counts,
    malformed_messages,
)
from reelwright.operators.posters import service_ids
from reelwright.operators.ratings import (
    RATING_COLUMNS,
    latest_ratings,
    merge_latest_ratings,
    parse_rating_lines,
)
from reelwright.schemas import TABLE_SCHEMAS
from reelwright.session import run_concurrently
from reelwright.sources.csv_files import read_catalog, read_links
from reelwright.sources.folders import checkpoint, join_path, require_inputs
from reelwright.sources.stores import FolderStore, Store, require_view
from reelwright.sources.versioned import VersionedTable

log = logging.getLogger(__name__)


def ingest_catalog(path: str, lake: Store) -> DataFrame:
    """Overwrite the lake's ``movies`` table with the catalog file and return the table."""
    require_inputs(lake.spark, catalog=path)
    lake.replace("movies", read_catalog(lake.spark, path))
    return require_view(lake, "movies")


def ingest_links(path: str, lake: Store) -> DataFrame:
    """Overwrite the lake's ``links`` table with one poster-service id per movie and return it."""
    require_inputs(lake.spark, links=path)
    lake.replace("links", service_ids(read_links(lake.spark, path)))
    return require_view(lake, "links")


def accepted_ratings_table(lake: FolderStore) -> VersionedTable:
    """Return the table of accepted rating lines, parsed into typed columns."""
    schema = f"line_id bigint, file_name string, {TABLE_SCHEMAS['ratings']}"
    return VersionedTable(
        lake.spark, join_path(lake.folder, "delivered_ratings"), schema
    )


def quarantine_table(lake: FolderStore) -> VersionedTable:
    """Return the table of rejected lines, with their file name and raw text."""
    path = join_path(lake.folder, "quarantined_lines")
    return VersionedTable(lake.spark, path, TABLE_SCHEMAS["rating_lines"])


def latest_ratings_table(lake: FolderStore) -> VersionedTable:
    """Return the table of the latest rating per user and movie, with its merge action."""
    schema = f"{TABLE_SCHEMAS['ratings']}, action string"
    return VersionedTable(lake.spark, join_path(lake.folder, "latest_ratings"), schema)


def ingest_rating_lines(lines: DataFrame, lake: FolderStore) -> dict[str, int]:
    """Append valid lines to the lake, quarantine invalid ones and return the new row counts.

    Previously ingested lines are skipped, so reloading a file is idempotent.
    """
    parsed = checkpoint(parse_rating_lines(lines))
    num_accepted, num_quarantined = run_concurrently(
        lake.spark,
        lambda: _append_new_lines(
            accepted_ratings_table(lake), parsed.filter("accepted")
        ),
        lambda: _append_new_lines(
            quarantine_table(lake), parsed.filter("not accepted")
        ),
    )
    log.info("Accepted %d lines and quarantined %d", num_accepted, num_quarantined)
    return {"accepted": num_accepted, "quarantined": num_quarantined}


def merge_rating_lines(
    lines: DataFrame, ratings: DataFrame, lake: FolderStore
) -> DataFrame:
    """Upsert incoming lines into the latest ratings table and return the table.

    On the first run the table is initialized from ``ratings``. Invalid lines are quarantined.
    """
    table = latest_ratings_table(lake)
    if not table.exists():
        table.replace(latest_ratings(ratings).withColumn("action", lit("kept")))
    parsed = checkpoint(parse_rating_lines(lines))
    merged, num_quarantined = run_concurrently(
        lake.spark,
        lambda: table.replace(
            merge_latest_ratings(table.read(), parsed.filter("accepted"))
        ),
        lambda: _append_new_lines(
            quarantine_table(lake), parsed.filter("not accepted")
        ),
    )
    log.info("Merged the delivery and quarantined %d lines", num_quarantined)
    return merged.select(*RATING_COLUMNS, "action")


def ingest_messages(messages: DataFrame, lake: Store) -> dict[str, int]:
    """Decode an archived topic into ``events`` and ``malformed_messages`` and return the counts."""
    observation = Observation()
    events = checkpoint(decode_events(messages).observe(observation, *event_counts()))
    valid_events = events.filter(col("kind") != MALFORMED).drop(
        "message_key", "payload"
    )
    run_concurrently(
        lake.spark,
        lambda: lake.replace("events", valid_events),
        lambda: lake.replace("malformed_messages", malformed_messages(events)),
    )
    log.info("Decoded the topic: %s", observation.get)
    return observation.get


def _append_new_lines(table: VersionedTable, lines: DataFrame) -> int:
    existing_lines = filter_by_keys(table.read(), lines, "file_name")
    return table.append(
        lines.join(existing_lines, ["file_name", "line_id"], "left_anti")
    ).count()
