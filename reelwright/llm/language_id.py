"""Language identification with bit-sliced Bloom filters of character n-grams.

Each language has a Bloom filter of its characteristic n-grams. All filters use the same hash
functions and are stored side by side, one bit per language in every slot, so the AND of an n-gram's
slots is the set of languages that contain it. A text's hits are counted per language and corrected
for that filter's false positives, and the language with the highest match rate is predicted.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    bitmap_construct_agg,
    col,
    create_map,
    explode,
    lit,
    shiftright,
)

from reelwright.llm.arrays import sizes_to_offsets, splitmix64, iter_text_blocks
from reelwright.llm.columns import text_bytes
from reelwright.sources.folders import materialize

UNDETERMINED = "und"
MAX_LANGUAGES = 256
MAX_NGRAM_LENGTH = 4

# An n-gram's three slot indices are three bit fields of its 64-bit hash.
_SLOT_BITS = 21
_SLOTS = 1 << _SLOT_BITS
_SLOT_SHIFTS = (0, _SLOT_BITS, 2 * _SLOT_BITS)

_BITMAP_BITS = 32768
_BLOCK_BYTES = 4 << 20
_CHARS_PER_BATCH = 1 << 18


@dataclass(frozen=True)
class LanguageModel:
    """Sorted language names and their Bloom filters. Language ``i`` uses bit ``i`` of each slot."""

    languages: Sequence[str]
    slots: np.ndarray
    false_positive_rates: np.ndarray

    def shares(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's estimated n-gram match rate per language, and its n-gram count."""
        hits = np.zeros((len(texts), len(self.languages)), np.int64)
        totals = np.zeros(len(texts), np.int64)
        for hashes, text_indices, starts in _iter_ngram_hashes(texts):
            masks = np.bitwise_and.reduce(
                [
                    self.slots.take((hashes >> shift) & (_SLOTS - 1), 0)
                    for shift in _SLOT_SHIFTS
                ]
            )
            for lang_index in range(len(self.languages)):
                is_hit = (masks[:, lang_index // 8] >> lang_index % 8) & 1
                hits[text_indices, lang_index] += np.add.reduceat(
                    is_hit, starts, dtype=np.int32
                )
            totals[text_indices] += np.diff(starts, append=len(hashes))
        fp_rates = self.false_positive_rates
        return (hits / np.maximum(totals, 1)[:, None] - fp_rates) / (
            1 - fp_rates
        ), totals

    def predict(self, text: Column) -> Column:
        """Return a struct of ``lang_pred`` and ``score`` for a column of UTF-8 bytes."""
        labels = pa.array([*self.languages, UNDETERMINED])

        @arrow_udf("lang_pred string, score double")
        def predict_language(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for texts in iter_text_blocks(batches, _CHARS_PER_BATCH):
                match_rates, totals = self.shares(texts)
                best = np.column_stack(
                    [match_rates, np.where(totals, -np.inf, np.inf)]
                ).argmax(1)
                scores = match_rates.max(1, initial=0).clip(0, 1)
                yield pa.StructArray.from_arrays(
                    [labels.take(best), scores], ["lang_pred", "score"]
                )

        return predict_language(text)


def fit_language_model(
    labelled: DataFrame, min_frequency: float = 2e-6, min_ratio: float = 0.2
) -> LanguageModel:
    """Fit a model on the ``text`` and ``lang`` of all rows with a language label.

    An n-gram is added to a language's filter if its relative frequency there is at least
    ``min_frequency``, which bounds the filter's load at any corpus size, and at least ``min_ratio``
    times its frequency in any other language, which excludes quotations and foreign boilerplate.
    The model takes 2 MB per eight languages. Raises ``ValueError`` if there are more than
    :data:`MAX_LANGUAGES` labels.
    """
    examples = labelled.select(
        col("lang").cast("string"), text_bytes().alias("text")
    ).dropna()
    partial_counts = examples.mapInArrow(
        _count_ngrams, "lang string, gram bigint, count bigint"
    )
    counts = materialize(
        partial_counts.groupBy("lang", "gram").agg(F.sum("count").alias("count"))
    )
    by_language = counts.groupBy("lang").sum("count").orderBy("lang")
    totals = dict(by_language.limit(MAX_LANGUAGES + 1).collect())
    if len(totals) > MAX_LANGUAGES:
        raise ValueError(f"The labels name more than {MAX_LANGUAGES} languages")
    languages = list(totals)
    slots = np.zeros((_SLOTS, (len(totals) + 7) // 8), np.uint8)
    bits_set = np.zeros(len(totals))
    if totals:
        totals_map = create_map(
            *[lit(item) for pair in totals.items() for item in pair]
        )
        frequency = col("count") / totals_map[col("lang")]
        selected_ngrams = (
            counts.filter(frequency >= min_frequency)
            .withColumn("highest", F.max(frequency).over(Window.partitionBy("gram")))
            .filter(frequency >= min_ratio * col("highest"))
        )
        for lang, first_slot, bitmap in _build_bloom_bitmaps(selected_ngrams).collect():
            lang_index = languages.index(lang)
            bits = np.unpackbits(np.frombuffer(bitmap, np.uint8), bitorder="little")
            slots[first_slot : first_slot + _BITMAP_BITS, lang_index // 8] |= (
                bits << lang_index % 8
            )
            bits_set[lang_index] += np.count_nonzero(bits)
    return LanguageModel(languages, slots, (bits_set / _SLOTS) ** len(_SLOT_SHIFTS))


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and ``score`` to every row, using only its full text and no shuffle.

    The score, from 0 to 1, is the fraction of the text's n-grams that match the predicted language.
    Ties go to the first language by name. A text that is null or has no letters gets ``und`` with a
    score of 0, as does every text if the model has no languages.
    """
    prediction = model.predict(text_bytes())
    return documents.withColumns(
        {name: prediction[name] for name in ("lang_pred", "score")}
    )


def filter_by_language_score(
    documents: DataFrame, model: LanguageModel, min_score: float = 0.3
) -> DataFrame:
    """Return the rows, unchanged, that score at least ``min_score`` in a language of the model.

    If the model has no languages, only texts without letters are dropped.
    """
    if not model.languages:
        return documents.filter(col("text").rlike(r"\p{L}"))
    pred = model.predict(text_bytes())
    return documents.filter(
        (pred["lang_pred"] != UNDETERMINED) & (pred["score"] >= min_score)
    )


def _iter_ngram_hashes(
    texts: Sequence[str],
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield batches of n-gram hashes, with their texts' indices and start offsets in the batch.

    N-grams of 2 to :data:`MAX_NGRAM_LENGTH` characters are taken from lower-cased runs of letters,
    padded with a word boundary at either end.
    """
    padded = [f" {text.lower()} " for text in texts]
    offsets = sizes_to_offsets([len(text) for text in padded])
    joined = "".join(padded) + " " * MAX_NGRAM_LENGTH
    for start in range(0, offsets[-1], _CHARS_PER_BATCH):
        chunk = joined[start : start + _CHARS_PER_BATCH + MAX_NGRAM_LENGTH]
        codes = np.frombuffer(chunk.encode("utf-32-le", "replace"), np.uint32)
        is_letter = np.strings.isalpha(codes.view("<U1"))
        letters = (codes * is_letter).astype(np.uint64)
        size = len(codes) - MAX_NGRAM_LENGTH
        rolling_hash = letters[:size].copy()
        within_word = is_letter[:size] | is_letter[1 : size + 1]
        for length in range(2, MAX_NGRAM_LENGTH + 1):
            rolling_hash *= 0x100000001B3
            rolling_hash += letters[length - 1 :][:size]
            positions = np.flatnonzero(within_word)
            bounds = positions.searchsorted(offsets - start)
            text_indices = np.flatnonzero(np.diff(bounds))
            yield splitmix64(rolling_hash[positions] + (length << 56)).view(
                np.int64
            ), text_indices, bounds[text_indices]
            within_word &= is_letter[length - 1 :][:size]


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for lang in batch["lang"].unique():
            texts = batch["text"].filter(pc.equal(batch["lang"], lang))
            for block in iter_text_blocks([texts], _BLOCK_BYTES):
                partial_counts = [
                    pa.table(
                        list(np.unique(hashes, return_counts=True)), ["gram", "count"]
                    )
                    for hashes, _, _ in _iter_ngram_hashes(block)
                ]
                by_ngram = pa.concat_tables(partial_counts).group_by(
                    "gram", use_threads=False
                )
                counts = by_ngram.aggregate([("count", "sum")]).rename_columns(
                    ["gram", "count"]
                )
                yield from counts.add_column(
                    0, "lang", pa.repeat(lang, len(counts))
                ).to_batches()


def _build_bloom_bitmaps(ngrams: DataFrame) -> DataFrame:
    """Build each language's Bloom filter in chunks the size of a Spark bitmap."""
    slot_indices = [
        shiftright("gram", shift).bitwiseAND(_SLOTS - 1) for shift in _SLOT_SHIFTS
    ]
    slots = ngrams.select("lang", explode(array(*slot_indices)).alias("slot"))
    bit_offset = col("slot") % _BITMAP_BITS
    return slots.groupBy("lang", col("slot") - bit_offset).agg(
        bitmap_construct_agg(bit_offset)
    )
