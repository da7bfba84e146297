"""Small test corpora. All text is synthetic."""

import random
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.functions import create_map, lit, timestamp_seconds

from tests.support import to_arrow_table

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

SYLLABLES = {
    "north": ["sk", "or", "und", "vik", "bj", "ald", "str", "øm"],
    "south": ["la", "mi", "to", "ña", "re", "cio", "pe", "zu"],
    "east": ["ко", "ва", "ст", "ли", "дру", "жи", "ны", "ще"],
}


def generate_text(seed: int, num_words: int, language: str = "north") -> str:
    """Generate seeded random words in a synthetic language."""
    rng = random.Random(seed)
    syllables = SYLLABLES[language]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


_PASSAGE = generate_text(1, 40)

EDGE_CASE_DOCUMENTS = [
    (0, _PASSAGE, "north", "a", len(_PASSAGE)),
    (0, _PASSAGE, "north", "a", len(_PASSAGE)),
    (0, generate_text(2, 30), "north", "b", 7),
    (1, None, None, None, None),
    (2, "", "north", "a", 0),
    (3, " \t\r\n\x0b\x0c ", "south", None, 7),
    (4, "12 + 3 = 15 !!!", None, "a", -1),
    (5, "One", "north", "", 3),
    (6, "two  WORDS", "north", "b", None),
    (
        7,
        f"{generate_text(3, 20, 'south')} {_PASSAGE} {generate_text(4, 20, 'south')}",
        "south",
        "b",
        1,
    ),
    (8, generate_text(5, 30_000, "east"), "east", "c", 10**12),
    (9, "ÉΣİ x\x00y 漢字 🙂 é it's <|endoftext|>", None, "c", 2),
    (10, "a" * 70_000, "south", "a", 70_000),
    (-(2**63), generate_text(6, 25, "east"), "east", "a", 3),
    (2**63 - 2, _PASSAGE, None, "b", 4),
    (None, _PASSAGE, "north", "a", 5),
    (None, generate_text(7, 25), "north", None, 6),
    (None, None, None, None, None),
]

# Intermediate column names used by the operators, plus one name that requires quoting.
_CLASHING_COLUMN_NAMES = """
row key block size first group draw copies lines digest others rank_pos slice occurrence alike a.b
""".split()


def with_clashing_columns(documents: DataFrame) -> DataFrame:
    """Add columns with edge-case types and names that collide with intermediate columns."""
    extra_columns = {name: lit(name) for name in _CLASHING_COLUMN_NAMES}
    extra_columns["identity"] = create_map(lit("k"), lit(1))
    extra_columns["count"] = timestamp_seconds(lit(9))
    return documents.withColumns(extra_columns)


def write_documents(data_dir: Path, rows: list[tuple]) -> str:
    """Write the rows to ``documents.parquet`` in ``data_dir`` and return the directory path."""
    pq.write_table(
        to_arrow_table(rows, DOCUMENTS_SCHEMA), data_dir / "documents.parquet"
    )
    return str(data_dir)
