"""Column expressions shared by the operators."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import array, coalesce, col, lit, octet_length, transform


def text_bytes() -> Column:
    """Return the ``text`` column as UTF-8 bytes. Nulls are treated as empty."""
    return coalesce(col("text").cast("string"), lit("")).cast("binary")


def stored_size() -> Column:
    """Return a document's size in bytes in a training file: its text plus one separator."""
    return octet_length(text_bytes()).cast("bigint") + 1


def eval_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once per row.

    Spark would otherwise re-evaluate it for every element in an array function that references it.
    """
    return transform(array(value), lambda x: func(x))[0]
