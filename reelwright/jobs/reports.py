"""Build the datasets for the three standard reports."""

from functools import partial

from reelwright.operators.popularity import (
    MIN_RATING_COUNT,
    movies_view,
    popular_movies,
    rating_totals,
)
from reelwright.operators.reports import REPORT_LENGTH, rating_histogram, top_genres
from reelwright.session import run_concurrently
from reelwright.sources.csv_files import read_catalog, read_ratings
from reelwright.sources.folders import checkpoint, require_inputs
from reelwright.sources.stores import Store


def build_reports(
    ratings_path: str,
    catalog_path: str,
    store: Store,
    min_rating_count: int = MIN_RATING_COUNT,
) -> None:
    """Overwrite ``ratings_report``, ``genres_report`` and ``popular_report`` in the store."""
    spark = store.spark
    require_inputs(spark, ratings=ratings_path, catalog=catalog_path)
    ratings = read_ratings(spark, ratings_path)
    catalog = read_catalog(spark, catalog_path)
    totals = checkpoint(rating_totals(ratings))
    reports = {
        "ratings_report": rating_histogram(ratings),
        "genres_report": top_genres(movies_view(catalog, totals)),
        "popular_report": popular_movies(
            catalog, totals, min_rating_count, REPORT_LENGTH
        ),
    }
    run_concurrently(
        spark, *[partial(store.replace, name, df) for name, df in reports.items()]
    )
