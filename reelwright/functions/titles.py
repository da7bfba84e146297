"""Column expressions for catalog titles, wiki page titles and genre lists."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_except,
    coalesce,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    split,
    trim,
)

from reelwright.functions.text import strip

# The catalog's placeholder for an empty genre list.
NO_GENRES = "(no genres listed)"

# Articles that the catalog moves to the end of a title, as in "Salt Ferry, The".
ARTICLES = (
    "The",
    "A",
    "An",
    "La",
    "Le",
    "Les",
    "Il",
    "El",
    "Die",
    "Das",
    "Der",
    "Une",
    "Un",
)

# Title suffixes that identify a film page, in the order they are removed.
FILM_QUALIFIERS = (
    r"\((?:[0-9]{4} )?film\)",
    r"\((?:[0-9]{4} )?(?:American |British )?film\)",
)


def extract_year(title: Column | str) -> Column:
    """Extract the first four-digit year in parentheses from anywhere in the title, or null."""
    return regexp_extract(title, r"\(([0-9]{4})\)", 1).try_cast("int")


def parse_genres(genres: Column | str) -> Column:
    """Split a pipe-separated list into distinct, unnormalized genres; empty if there are none."""
    tokens = split(coalesce(genres, lit("")), r"\|")
    return array_except(tokens, lit(["", NO_GENRES]))


def normalize_title(title: Column | str) -> Column:
    """Normalize a title into a join key: "Salt Ferry, The (1999)" becomes "the salt ferry".

    Words keep only ASCII letters and digits. A null title, or one with none, gives an empty string.
    """
    base_title = strip(regexp_replace(strip(title), r"\([0-9]{4}\)\z", ""))
    trailing_article = rf"(?is)\A(.*),\p{{IsWhite_Space}}+({'|'.join(ARTICLES)})\z"
    reordered_title = regexp_replace(base_title, trailing_article, "$2 $1")
    normalized = trim(regexp_replace(lower(reordered_title), "[^a-z0-9]+", " "))
    return coalesce(normalized, lit(""))


def normalize_page_title(page_title: Column | str) -> Column:
    """Remove qualifiers like "(1999 film)" from a page title and apply :func:`normalize_title`."""
    for qualifier in FILM_QUALIFIERS:
        page_title = regexp_replace(strip(page_title), rf"(?i){qualifier}\z", "")
    return normalize_title(page_title)
