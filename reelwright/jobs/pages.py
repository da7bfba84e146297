"""Precompute the web application's pages and API responses from a request log."""

from functools import partial

from pyspark.sql import DataFrame

from reelwright.operators import pages
from reelwright.operators.search import search_titles
from reelwright.session import run_concurrently
from reelwright.sources.stores import Store


def build_pages(requests: DataFrame, views: pages.Views, output: Store) -> None:
    """Overwrite one table in ``output`` for each type of page or API response."""
    page_users = pages.requesting_users(requests, pages.PAGE_ROUTE)
    api_users = pages.requesting_users(requests, pages.API_ROUTE)
    tables = {
        "home_page": pages.home_page(views),
        "trending_cards": pages.trending_cards(views),
        "recommend_pages": pages.recommend_pages(page_users, views),
        "recommend_payloads": pages.recommend_payloads(api_users, views),
        "search_results": search_titles(pages.search_keywords(requests), views.movies),
    }
    writes = [partial(output.replace, name, df) for name, df in tables.items()]
    run_concurrently(output.spark, *writes)
