"""Clients of the outside service that knows the movies' posters."""

import time
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from http.client import HTTPException
from typing import NamedTuple
from urllib.error import HTTPError
from urllib.parse import quote
from urllib.request import urlopen

from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_list, sort_array, struct

from reelwright.distribution.ranking import top_n_per_group


class PosterResponse(NamedTuple):
    """The answer to one call. A timeout or a broken connection has no status."""

    status: int | None = None
    retry_after: int | None = None
    body: str | None = None


@dataclass(frozen=True)
class PosterService:
    """How to reach a poster service.

    ``call`` and ``wait`` run inside tasks. ``call`` gets a request, which is a row with ``tmdb_id``
    and any columns that ``prepare`` added, and the number of tries made before. ``save_every`` is
    the number of lookups after which a job saves its progress.
    """

    call: Callable[[Mapping, int], PosterResponse]
    wait: Callable[[float], None] = time.sleep
    prepare: Callable[[DataFrame, int], DataFrame] = lambda ids, max_tries: ids
    save_every: int = 500


def http_service(
    url_template: str,
    api_key: str,
    timeout_seconds: float = 12,
    open_url: Callable = urlopen,
) -> PosterService:
    """The real service. ``url_template`` has the placeholders ``{id}`` and ``{key}``.

    The key travels only inside the task function, so it appears in no plan, table or message.
    """
    if not api_key:
        raise ValueError("The poster service needs an API key")

    def call(request: Mapping, _: int) -> PosterResponse:
        url = url_template.format(
            id=quote(request["tmdb_id"], ""), key=quote(api_key, "")
        )
        try:
            with open_url(url, timeout=timeout_seconds) as response:
                return PosterResponse(
                    response.status, body=response.read().decode(errors="replace")
                )
        except HTTPError as refusal:
            delay = refusal.headers.get("Retry-After", "")
            return PosterResponse(
                refusal.code, int(delay) if delay.isdecimal() else None
            )
        except (OSError, HTTPException):
            return PosterResponse()

    return PosterService(call)


def recorded_service(replies: DataFrame) -> PosterService:
    """A service that answers an id's tries with its recorded replies in order, without waiting."""

    def prepare(ids: DataFrame, max_tries: int) -> DataFrame:
        usable = top_n_per_group(replies, ["tmdb_id"], ["reply_id"], max_tries)
        script = sort_array(collect_list(struct("reply_id", *PosterResponse._fields)))
        return ids.join(
            usable.groupBy("tmdb_id").agg(script.alias("script")), "tmdb_id", "left"
        )

    def call(request: Mapping, tries_made: int) -> PosterResponse:
        remaining = (request["script"] or [])[tries_made:]
        return (
            PosterResponse(*[remaining[0][name] for name in PosterResponse._fields])
            if remaining
            else PosterResponse()
        )

    return PosterService(call, lambda seconds: None, prepare)
