"""Publish batch views to the serving store, standalone or as the last stage of the pipeline."""

import logging
from collections.abc import Sequence
from functools import partial

from reelwright.jobs.batch_views import (
    BatchSettings,
    ViewError,
    build_batch_views,
    build_history,
)
from reelwright.jobs.posters import PosterSettings, enrich_posters
from reelwright.schemas import BATCH_VIEW_NAMES
from reelwright.session import run_concurrently
from reelwright.sources.folders import join_path, require_inputs
from reelwright.sources.poster_service import PosterService
from reelwright.sources.stores import FolderStore, Store, require_view

log = logging.getLogger(__name__)

SERVING_TABLES = (*BATCH_VIEW_NAMES, "user_history")


def publish_views(
    view_store: Store, serving_store: Store, names: Sequence[str] = BATCH_VIEW_NAMES
) -> dict[str, int | None]:
    """Overwrite each serving table with the view of the same name and return the row counts.

    A missing view is skipped: its existing table is unchanged and its count is ``None``. Row counts
    are validated after each write, because a retried task can leave duplicate rows in a database.
    """

    def publish(name: str) -> int | None:
        df = view_store.read(name)
        if df is None:
            log.warning("Skipped '%s': there is no such view", name)
            return None
        serving_store.replace(name, df)
        source_count = df.count()
        target_count = require_view(serving_store, name).count()
        if target_count != source_count:
            raise ViewError(
                f"Published {source_count} rows to '{name}', but it holds {target_count}"
            )
        log.info("Published %d rows to '%s'", source_count, name)
        return source_count

    return dict(
        zip(
            names,
            run_concurrently(
                view_store.spark, *[partial(publish, name) for name in names]
            ),
        )
    )


def retrain_and_publish(
    ratings_path: str,
    catalog_path: str,
    links_path: str,
    service: PosterService,
    staging_dir: str,
    serving_store: Store,
    settings: BatchSettings = BatchSettings(),
    poster_settings: PosterSettings = PosterSettings(),
) -> dict[str, int | None]:
    """Retrain, build the history, fetch posters and publish; return the published row counts.

    The first three stages write to ``staging_dir``. A failed stage raises, so the serving store is
    updated only after all three succeed. Rerunning the pipeline completes a failed run.
    """
    require_inputs(
        serving_store.spark,
        ratings=ratings_path,
        catalog=catalog_path,
        links=links_path,
    )
    view_store = FolderStore(serving_store.spark, join_path(staging_dir, "views"))
    build_batch_views(ratings_path, catalog_path, view_store, settings)
    build_history(ratings_path, view_store)
    enrich_posters(
        view_store,
        links_path,
        service,
        join_path(staging_dir, "posters"),
        poster_settings,
    )
    return publish_views(view_store, serving_store, SERVING_TABLES)
