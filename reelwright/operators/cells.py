"""Speed view row format: a ranked list as JSON cells ``rec:0``, ``rec:1``, ... and an update time."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    coalesce,
    col,
    collect_list,
    concat,
    isnotnull,
    length,
    lit,
    posexplode,
    regexp_replace,
    sort_array,
    struct,
    transform,
    when,
)

from reelwright.distribution.partitioning import repartition_if_small
from reelwright.functions.json_objects import (
    to_json_object,
    finite_or_null,
    parse_json_object,
)

TRENDING_ROW_KEY = "__TRENDING__"
CELL_PREFIX = "rec:"
UPDATED_AT_CELL = "rec:updated_at"
ENTRY_FIELDS = {"movie_id": "bigint", "title": "string", "score": "double"}


def user_row_key() -> Column:
    """Derive the ``row_key`` of a user's list from ``user_id``."""
    return col("user_id").cast("string").alias("row_key")


def filter_user_rows(speed_rows: DataFrame) -> DataFrame:
    """Keep rows whose key is a user id in canonical decimal form, and add it as ``user_id``."""
    numeric_key_rows = speed_rows.filter(col("row_key").rlike(r"\A(0|[1-9][0-9]*)\z"))
    with_user_id = numeric_key_rows.withColumn(
        "user_id", col("row_key").try_cast("bigint")
    )
    return with_user_id.filter(isnotnull("user_id"))


def encode_rows(entries: DataFrame) -> DataFrame:
    """Encode list entries as one row of cells per ``row_key``, ordered by ``rank_pos``.

    The update time is the maximum ``updated_at``, defaulting to 0. An entry with a null
    ``rank_pos`` contributes only its timestamp, which is how an empty list is written.
    """
    score = finite_or_null("score")
    content = to_json_object(movie_id=col("movie_id"), title=col("title"), score=score)
    entry = when(isnotnull("rank_pos"), struct("rank_pos", content.alias("content")))

    def build_cell(name: Column, value: Column) -> Column:
        return struct(name.alias("name"), value.alias("content"))

    entry_cells = transform(
        sort_array(collect_list("entry"))["content"],
        lambda value, index: build_cell(
            concat(lit(CELL_PREFIX), index.cast("string")), value
        ),
    )
    updated_at_cell = build_cell(
        lit(UPDATED_AT_CELL), coalesce(F.max("updated_at"), lit(0)).cast("string")
    )
    by_key = entries.withColumn("entry", entry).groupBy("row_key")
    return by_key.agg(array_append(entry_cells, updated_at_cell).alias("cells"))


def decode_rows(speed_rows: DataFrame) -> DataFrame:
    """Decode each row into list entries, with a 1-based ``rank_pos`` ordered by cell index.

    The update time, unrecognised cells and malformed content are skipped. Missing fields are null.
    """

    def decode_cell(cell: Column) -> Column:
        # Sorting by length, then lexicographically, gives numeric order for indices of any size.
        digits = regexp_replace(cell["name"], rf"\A{CELL_PREFIX}0*", "")
        entry = parse_json_object(cell["content"], ENTRY_FIELDS).alias("entry")
        return struct(length(digits), digits, cell["name"], entry)

    entry_cells = F.filter(
        "cells", lambda cell: cell["name"].rlike(rf"\A{CELL_PREFIX}[0-9]+\z")
    )
    valid_cells = F.filter(
        transform(entry_cells, decode_cell), lambda cell: cell.entry.isNotNull()
    )
    passthrough_columns = [name for name in speed_rows.columns if name != "cells"]
    entries = repartition_if_small(speed_rows).select(
        *passthrough_columns,
        posexplode(sort_array(valid_cells)["entry"]).alias("place", "entry"),
    )
    return entries.select(
        *passthrough_columns, (col("place") + 1).alias("rank_pos"), "entry.*"
    )
