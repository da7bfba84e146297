"""Queries that run each operator with production settings on the full tables of a data folder.

Every query takes ``(spark, data_dir)``. The folder holds ``documents.parquet`` (``doc_id``,
``text``, ``lang``, ``source``, ``n_chars``) and ``embeddings.parquet`` (``vec_id``, ``embedding``).
Vocabularies are loaded from ``TOKENIZER_DIR``.
"""

import hashlib
from collections.abc import Collection, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    crc32,
    lit,
    lower,
    lpad,
    octet_length,
    sha2,
    size,
)

from reelwright.distribution.partitioning import repartition_if_small
from reelwright.llm import byte_bpe
from reelwright.llm.batches import limit_arrow_batch_size
from reelwright.llm.columns import text_bytes
from reelwright.llm.language_id import fit_language_model, identify_languages
from reelwright.llm.licenses import scan_licenses
from reelwright.llm.mixing import mix_sources
from reelwright.llm.repeats import find_repeated_spans
from reelwright.llm.sharding import plan_shards
from reelwright.llm.simhash import near_duplicate_groups
from reelwright.llm.token_counts import COUNT_COLUMNS, count_tokens
from reelwright.llm.top_k import quantize, search_top_k
from reelwright.llm.vocabularies import (
    read_byte_ranks,
    read_word_pieces,
    vocabulary_path,
)
from reelwright.sources.folders import materialize
from reelwright.sources.tables import table_path

DOCUMENT_COLUMNS = {
    "doc_id": "bigint",
    "text": "string",
    "lang": "string",
    "source": "string",
    "n_chars": "bigint",
}
BYTE_VOCABULARY = "byte_bpe_multi_50k.tiktoken"
PIECE_VOCABULARY = "piece_bpe_32k.model"
NUM_SHARDS = 16
QUERY_STRIDE = 20
NUM_NEIGHBOURS = 20

_TOKEN_CHECK_COLUMNS = {
    "n_tokens": "bigint",
    "ids_sha256": "string",
    "decoded_sha256": "string",
}


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table and cast it to the :data:`DOCUMENT_COLUMNS` schema."""
    columns = [
        col(name).cast(data_type) for name, data_type in DOCUMENT_COLUMNS.items()
    ]
    return repartition_if_small(
        spark.read.parquet(table_path(data_dir, "documents")).select(*columns)
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash and the smallest id among its near duplicates."""
    groups = near_duplicate_groups(read_documents(spark, data_dir))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's canonical digest, full-text licence match and licence notices."""
    return scan_licenses(read_documents(spark, data_dir))


def word_piece_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words, greedily matched word pieces and unknown words in each document."""
    vocabulary = read_word_pieces(vocabulary_path(PIECE_VOCABULARY))
    return count_tokens(read_documents(spark, data_dir), vocabulary).select(
        "doc_id", *COUNT_COLUMNS
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample one shuffled epoch, weighting each source by the square root of its size."""
    return mix_sources(read_documents(spark, data_dir))


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, excluding a 25% ``held_out`` split from training."""
    fold = crc32(col("doc_id").cast("string").cast("binary")) % 4
    documents = read_documents(spark, data_dir).withColumn(
        "held_out", fold.eqNullSafe(2)
    )
    model = fit_language_model(documents.filter(~col("held_out")))
    return identify_languages(documents, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def shard_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a slot in one of 16 shards.

    The sharding strategy (``law``) is ``bytes``, which balances shards by size. ``grown_shard``,
    a document's shard after one more is added, applies only to key-based sharding and so is null.
    """
    return plan_shards(read_documents(spark, data_dir), shards=NUM_SHARDS).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each document's 50+ byte spans repeated from earlier documents, and hash the rest."""
    n_bytes = coalesce(octet_length("text"), lit(0)).cast("bigint")
    return find_repeated_spans(
        read_documents(spark, data_dir).select("doc_id", "text")
    ).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - octet_length("kept")).alias("n_removed"),
        size("repeats").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours of every twentieth embedding by quantized inner product."""
    vectors = materialize(
        quantize(spark.read.parquet(table_path(data_dir, "embeddings")))
    )
    return search_top_k(
        vectors.filter(col("vec_id") % QUERY_STRIDE == 0), vectors, NUM_NEIGHBOURS
    )


NEAREST_EMBEDDINGS_SQL = f"""
WITH vectors AS (
    SELECT vec_id, [floor(64 * x::DOUBLE) FOR x IN embedding] AS vector
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scores AS (
    SELECT query.vec_id AS query_id, other.vec_id,
           list_inner_product(query.vector, other.vector)::BIGINT AS score
    FROM vectors query JOIN vectors other ON other.vec_id <> query.vec_id
    WHERE query.vec_id % {QUERY_STRIDE} = 0
)
SELECT query_id,
       row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INTEGER AS rank,
       vec_id, score
FROM scores QUALIFY rank <= {NUM_NEIGHBOURS}
"""


def byte_bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and checksums of its token ids and decoded bytes."""
    return tokenize_with_checksums(
        read_documents(spark, data_dir), _TOKEN_CHECK_COLUMNS
    ).select("doc_id", *_TOKEN_CHECK_COLUMNS)


def tokenize_with_checksums(
    documents: DataFrame,
    columns: Collection[str] = ("token_ids", *_TOKEN_CHECK_COLUMNS),
) -> DataFrame:
    """Add ``token_ids``, ``n_tokens``, and the SHA-256 of the ids and of their decoded bytes.

    Ids are hashed as little-endian unsigned 32-bit integers. They are decoded and hashed in the
    Python worker that encoded them, and are sent to the JVM only if requested in ``columns``.
    """
    ranks = read_byte_ranks(vocabulary_path(BYTE_VOCABULARY))
    decoder = byte_bpe.Decoder(ranks)
    types = {"token_ids": "array<int>", **_TOKEN_CHECK_COLUMNS}

    def hash_values(values: Iterable) -> pa.Array:
        return pa.array(
            [hashlib.sha256(value).hexdigest() for value in values], pa.string()
        )

    @arrow_udf(", ".join(f"{name} {types[name]}" for name in columns))
    def compute_checksums(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for token_ids in batches:
            fields = {
                "token_ids": token_ids,
                "n_tokens": token_ids.value_lengths().cast(pa.int64()),
                "ids_sha256": hash_values(
                    ids.values.to_numpy().astype("<u4") for ids in token_ids
                ),
                "decoded_sha256": hash_values(decoder.spell(token_ids).to_pylist()),
            }
            yield pa.StructArray.from_arrays(
                [fields[name] for name in columns], list(columns)
            )

    result = compute_checksums(byte_bpe.encode(text_bytes(), ranks))
    return limit_arrow_batch_size(documents).withColumns(
        {name: result[name] for name in columns}
    )
