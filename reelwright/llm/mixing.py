"""Mix sources to target weights by Poisson resampling, using only built-in Spark functions.

A source's sampling rate is its target size divided by its actual size. Each of its documents is
emitted a Poisson-distributed number of times with that mean. The random draw is a hash of the
document, so the mix is deterministic across retries and partitionings.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    exp,
    explode,
    floor,
    greatest,
    least,
    lit,
    log,
    md5,
    sequence,
    shiftrightunsigned,
    sort_array,
    sqrt,
    struct,
    to_json,
    when,
    xxhash64,
)

from reelwright.distribution.partitioning import compute_num_blocks, lookup_join
from reelwright.llm.columns import stored_size
from reelwright.llm.occurrences import number_occurrences, occurrence_hash
from reelwright.sources.folders import materialize

_COPIES_PER_RUN = 256
_MAX_PARTITION_BYTES = 32 << 20
_MIN_PARTITION_BYTES = 1 << 20


@dataclass(frozen=True)
class MixTarget:
    """Target composition and size of the mix, in expected bytes of text.

    ``weights`` gives the sources' relative shares. Unlisted sources are excluded, and the key
    ``None`` matches rows with a null source. Without weights, a source's share is proportional to
    its size to the power ``1 / temperature``, which upsamples small sources. The mix is ``epochs``
    times as large as the input. The share of a listed source with no documents is redistributed to
    the others.
    """

    weights: Mapping[str | None, float] | None = None
    temperature: float = 2.0
    epochs: float = 1.0

    def __post_init__(self):
        if (
            self.temperature <= 0
            or min([self.epochs, *(self.weights or {}).values()]) < 0
        ):
            raise ValueError(
                "The temperature must be positive; epochs and weights not negative"
            )

    def weight(self, source: Column, size: Column) -> Column:
        """Return a source's unnormalized weight."""
        if self.weights is None:
            return F.pow(size, 1 / self.temperature)
        cases = [
            when(source.eqNullSafe(name), float(w)) for name, w in self.weights.items()
        ]
        return coalesce(*cases, lit(0.0))


def compute_sampling_rates(
    documents: DataFrame, target: MixTarget = MixTarget()
) -> DataFrame:
    """Return ``size``, target ``share`` and sampling ``rate`` per ``source``, including null."""
    sizes = materialize(
        documents.groupBy(col("source").cast("string").alias("source"))
        .agg(F.sum(stored_size()).alias("size"))
        .withColumn("weight", target.weight(col("source"), col("size")))
    )
    total_size, total_weight = sizes.agg(F.sum("size"), F.sum("weight")).first()
    # Round the total, since the last digits of a floating-point sum depend on summation order.
    share = col("weight") / float(f"{total_weight or 1:.12g}")
    rate = share * target.epochs * (total_size or 0) / col("size")
    return sizes.select("source", "size", share.alias("share"), rate.alias("rate"))


def mix_sources(
    documents: DataFrame, target: MixTarget = MixTarget(), seed: int = 0
) -> DataFrame:
    """Resample and globally shuffle documents, numbering each one's copies from 0 in ``copy``.

    Rows are sorted by ``shuffle_key`` within and across partitions. Null and empty texts are
    included with a size of 1. Every row is sampled independently, including duplicates and rows
    with a null id. The shuffle key is uniform, so no task gets a whole source or group of copies.
    """
    # Encode the source as a null-safe join key.
    source_key = to_json(array(col("source").cast("string"))).alias("source")
    rates = compute_sampling_rates(documents, target).select(source_key, "size", "rate")
    mixed_size, max_rate = rates.agg(
        F.sum(col("size") * col("rate")), F.max("rate")
    ).first()
    row_hash = xxhash64(lit(seed), "doc_id", "text")
    # Give the input columns temporary positional names to avoid name collisions.
    input_df = documents.drop("copy", "shuffle_key")
    input_cols = [f"column_{i}" for i in range(len(input_df.columns))]
    hashed = input_df.select("*", source_key, row_hash).toDF(
        *input_cols, "source", "draw"
    )
    duplicate_key = xxhash64("source", "draw")
    content_hash = md5(to_json(struct(*input_cols)))
    numbered = number_occurrences(
        hashed.withColumn("alike", duplicate_key), "alike", [content_hash]
    )
    salted = numbered.select(
        *input_cols, "source", occurrence_hash("draw").alias("draw")
    )
    cdf_up_to_draw = F.filter(
        "cumulative", lambda p: p <= _hash_to_unit_interval(col("draw"))
    )
    with_counts = lookup_join(
        salted, materialize(_build_poisson_cdfs(rates)), "source"
    ).select(
        *input_cols, "draw", (col("least") + F.size(cdf_up_to_draw)).alias("copies")
    )
    spark = documents.sparkSession
    size = int(mixed_size or 0)
    num_partitions = compute_num_blocks(
        spark, size, _MAX_PARTITION_BYTES, _MIN_PARTITION_BYTES
    )

    run_start = col("first")
    last_copy = col("copies") - 1
    run_starts = when(last_copy >= 0, sequence(lit(0), last_copy, lit(_COPIES_PER_RUN)))
    runs = with_counts.withColumn("first", explode(run_starts))
    if (max_rate or 0) > _COPIES_PER_RUN:
        # A few documents make up much of the mix, so spread their replication to avoid skew.
        runs = runs.repartition(num_partitions, "draw", "first")
    copy_id = explode(
        sequence(run_start, least(run_start + _COPIES_PER_RUN - 1, last_copy))
    )
    keyed = runs.select(*input_cols, "draw", copy_id.alias("copy")).select(
        *input_cols,
        "copy",
        _hash_to_unit_interval(xxhash64("draw", "copy")).alias("shuffle_key"),
    )
    # The keys are uniform, so they can be range-partitioned without sampling.
    shuffled = keyed.repartitionById(
        num_partitions, (col("shuffle_key") * num_partitions).cast("int")
    )
    ordered = shuffled.sortWithinPartitions("shuffle_key")
    return ordered.toDF(*input_df.columns, "copy", "shuffle_key")


def _build_poisson_cdfs(rates: DataFrame) -> DataFrame:
    """Build each source's Poisson CDF as ``cumulative``, starting at the count ``least``.

    Counts beyond nine standard deviations are too unlikely for a 53-bit draw to resolve.
    Probabilities are accumulated from the minimum count in log space, to avoid overflow and
    underflow at any rate.
    """
    rate, count = col("rate"), col("count")
    half_width = 9 * sqrt(rate) + 20
    min_count = greatest(floor(rate - half_width), lit(0))
    source_window = Window.partitionBy("source")
    running_window = source_window.orderBy("count")
    log_mass = F.sum(when(count > min_count, log(rate / count)).otherwise(0.0)).over(
        running_window
    )
    return (
        rates.filter(rate > 0)
        .withColumn("count", explode(sequence(min_count, ceil(rate + half_width))))
        .withColumn("mass", exp(log_mass))
        .withColumn(
            "mass",
            F.sum("mass").over(running_window) / F.sum("mass").over(source_window),
        )
        .groupBy("source")
        .agg(
            F.min(count).alias("least"),
            sort_array(collect_list("mass")).alias("cumulative"),
        )
    )


def _hash_to_unit_interval(hash_value: Column) -> Column:
    return shiftrightunsigned(hash_value, 11) / float(1 << 53)
