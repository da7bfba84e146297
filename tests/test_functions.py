"""Tests for column expressions, using known examples and Python reference implementations."""

import json
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit, regexp_like, year

from reelwright.functions import text, times, titles, vectors
from reelwright.functions.json_objects import (
    to_json_object,
    finite_or_null,
    parse_json_object_once,
)
from tests.odd_tables import NO_BREAK_SPACE

FEW_LARGE_EXAMPLES = settings(
    max_examples=5, deadline=None, derandomize=True, database=None
)


@pytest.fixture(scope="module")
def apply(table):
    """Return a helper that evaluates an expression on the ``value`` column, preserving input order."""

    def evaluate(expression, values, data_type="string"):
        df = table([(value,) for value in values], f"value {data_type}")
        return df.select(expression).toArrow().column(0).to_pylist()

    return evaluate


def test_strip_removes_only_leading_and_trailing_unicode_whitespace(apply):
    padded = [
        f"{text.WHITESPACE}a{NO_BREAK_SPACE}b{text.WHITESPACE}",
        "\N{ZERO WIDTH SPACE}a",
        None,
    ]
    assert apply(text.strip("value"), padded) == [
        f"a{NO_BREAK_SPACE}b",
        "\N{ZERO WIDTH SPACE}a",
        None,
    ]


def test_fold_accents_removes_diacritics_and_lowercases(apply):
    folded = apply(text.fold_accents("value"), ["CAFÉ Ünïon", "Øß", None])
    assert folded == ["cafe union", "øß", None]


def test_extracts_year_and_normalizes_catalog_titles(apply):
    expected = {
        "Long Road, The (1999)": (1999, "the long road"),
        "Café Noir (1984) (2003)": (1984, "caf noir 1984"),
        "Good, Bad, THE": (None, "the good bad"),
        "Voyage, L' (1960)": (1960, "voyage l"),
        "Lost City, The (Cité perdue, La) (1995)": (
            1995,
            "lost city the cit perdue la",
        ),
        "Zero Hour (2006–2007)": (None, "zero hour 2006 2007"),
        f"Nuit,{NO_BREAK_SPACE}Une{NO_BREAK_SPACE}(2001)\n": (2001, "une nuit"),
        "Road,The": (None, "road the"),
        "千の夜 (２００１)": (None, ""),
        None: (None, ""),
    }
    years = apply(titles.extract_year("value"), expected)
    assert list(zip(years, apply(titles.normalize_title("value"), expected))) == list(
        expected.values()
    )


def test_normalize_page_title_removes_only_known_film_qualifiers(apply):
    expected = {
        "The Long Road (2015 film)": "the long road",
        "Zero Hour (2001 AMERICAN Film) ": "zero hour",
        "Zero Hour (2001 French film)": "zero hour 2001 french film",
        "Zero Hour (British film) (film)": "zero hour",
        "Zero Hour (film) (British film)": "zero hour film",
    }
    assert apply(titles.normalize_page_title("value"), expected) == list(
        expected.values()
    )


def test_parse_genres_returns_distinct_valid_tokens_verbatim(apply):
    raw_genres = [
        "Drama|drama||Drama|Comedy ",
        "(no genres listed)|War",
        "(no genres listed)",
        None,
    ]
    expected = [["Drama", "drama", "Comedy "], ["War"], [], []]
    assert apply(titles.parse_genres("value"), raw_genres) == expected


def test_time_functions_use_utc_and_round_down(apply):
    seconds = [
        -1,
        0,
        1_577_836_799,
        times.LAST_SECOND_OF_9999,
        times.LAST_SECOND_OF_9999 + 1,
    ]
    years = apply(year(times.utc_date(col("value"))), seconds, "bigint")
    assert years == [None, 1970, 2019, 9999, None]
    hours = apply(
        times.floor_to(col("value"), times.HOUR), [-1, 3599, 3600, -(2**63)], "bigint"
    )
    assert hours == [-3600, 0, 3600, None]


@FEW_LARGE_EXAMPLES
@given(st.randoms(use_true_random=True))
def test_wildcard_to_regex_matches_backtracking_reference(table, rng):
    def random_string(alphabet, length_bound):
        return "".join(rng.choices(alphabet, k=rng.randrange(length_bound)))

    pairs = [
        (random_string("ab%%__.\\(^$🌙", 5), random_string("aab_%.\\(^$\n🌙", 9))
        for _ in range(400)
    ]
    match_expr = regexp_like("title", text.wildcard_to_regex("pattern"))
    result_df = table(pairs, "pattern string, title string").select("*", match_expr)
    for pattern, title, is_match in result_df.collect():
        regex = "".join(
            {"%": ".*", "_": "."}.get(char, re.escape(char)) for char in pattern
        )
        assert is_match == bool(re.search(regex, title, re.DOTALL)), (pattern, title)


def test_many_wildcards_avoid_catastrophic_backtracking(apply):
    pathological_regex = text.wildcard_to_regex(lit("a%" * 40 + "b"))
    assert apply(regexp_like("value", pathological_regex), ["a" * 5000]) == [False]


def parse_fields_in_python(document):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        parsed = json.loads(document, parse_constant=reject_constant)
    except ValueError:
        return None
    if not isinstance(parsed, dict):
        return None
    int_value, numeric_value, string_value = (parsed.get(name) for name in "inw")
    return {
        "i": (
            int_value
            if type(int_value) is int and -(2**63) <= int_value < 2**63
            else None
        ),
        "n": float(numeric_value) if type(numeric_value) in (int, float) else None,
        "w": string_value if isinstance(string_value, str) else None,
    }


@FEW_LARGE_EXAMPLES
@given(st.randoms(use_true_random=True))
def test_parse_json_object_once_matches_strict_parser(apply, rng):
    # The documents are synthetic, and many are intentionally malformed.
    values = [
        "1",
        "-0",
        "1.0",
        "1e2",
        str(2**63 - 1),
        str(2**63),
        '"1"',
        '"NaN"',
        '""',
        "true",
    ]
    values += [
        "null",
        "[1]",
        '{"i": 5}',
        r'"\"\\\n"',
        "NaN",
        "01",
        "'x'",
        '"a\tb"',
        r'"\q"',
        "",
    ]
    templates = ["{%s}"] * 8
    templates += [
        " {%s}\n",
        "{%s",
        "{%s,}",
        "{%s} x",
        "{%s}]",
        "{%s},{}",
        "[{%s}]",
        "%s",
    ]

    def generate_document():
        names = rng.choices("inwIx", k=rng.randrange(4))
        return rng.choice(templates) % ", ".join(
            f'"{name}": {rng.choice(values)}' for name in names
        )

    documents = [generate_document() for _ in range(600)]
    parsed = apply(
        parse_json_object_once("value", {"i": "bigint", "n": "double", "w": "string"}),
        documents,
    )
    assert dict(zip(documents, parsed)) == {
        doc: parse_fields_in_python(doc) for doc in documents
    }


def test_to_json_object_writes_null_for_missing_and_non_finite_values(apply):
    serialized = apply(
        to_json_object(score=finite_or_null("value")),
        [-1.5, None, np.nan, np.inf],
        "double",
    )
    assert serialized == ['{"score":-1.5}'] + ['{"score":null}'] * 3


def test_vector_expressions_and_conversions(table):
    df = table([([1.0, 2.0], [3.0, 0.5])], "a array<float>, b array<float>")
    result_df = df.select(vectors.dot("a", "b"), vectors.squared_distance("a", "b"))
    assert tuple(result_df.first()) == (4, 6.25)
    matrix = np.arange(6.0).reshape(3, 2)
    assert (vectors.to_matrix(vectors.to_vectors(matrix)[1:]) == matrix[1:]).all()
    packed = vectors.to_bytes(matrix, "float32")
    unpacked = vectors.from_bytes(
        pa.chunked_array([packed[2:], packed[1:2]]), "float32"
    )
    assert (unpacked == matrix[[2, 1]]).all()
