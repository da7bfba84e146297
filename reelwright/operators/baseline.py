"""Bias-only baseline model: rating = global mean + user offset + movie offset."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit, try_divide

from reelwright.distribution.partitioning import compute_num_blocks, broadcast_if_small
from reelwright.operators.factor_model import REGULARISATION
from reelwright.operators.ratings import complete_ratings
from reelwright.sources.folders import cached, checkpoint

_BYTES_PER_OFFSET = 32
_MAX_ROWS_PER_TASK = 5_000_000
_MIN_ROWS_PER_TASK = 20_000


def fit_rating_baseline(
    ratings: DataFrame, iterations: int = 10, regularisation: float = REGULARISATION
) -> DataFrame:
    """Fit movie and user offsets alternately, movies first, and return each id's adjusted mean.

    An offset is the mean residual after subtracting the global mean and the other side's offsets,
    shrunk by the regularisation. Repeated ratings are aggregated into weighted user-movie pairs,
    which stay partitioned by user. Each iteration is then a single pass that computes user offsets
    within partitions and shuffles only per-movie sums.
    """
    if iterations < 1:
        raise ValueError("At least one iteration is needed")
    by_pair = complete_ratings(ratings).groupBy("user_id", "movie_id")
    pair_totals = by_pair.agg(count("*").alias("rows"), F.sum("rating").alias("total"))
    num_partitions = compute_num_blocks(
        ratings.sparkSession, ratings.count(), _MAX_ROWS_PER_TASK, _MIN_ROWS_PER_TASK
    )
    with cached(
        pair_totals.repartition(num_partitions, "user_id").sortWithinPartitions(
            "user_id"
        )
    ) as pairs:
        global_mean_expr = try_divide(F.sum("total"), F.sum("rows"))
        global_mean, num_movies = (
            pairs.agg(global_mean_expr, count_distinct("movie_id")).fillna(0).first()
        )
        residual_sum = F.sum(col("total") - col("rows") * (col("offset") + global_mean))
        num_ratings = F.sum("rows")
        shrinkage = 1 + regularisation
        user_window = Window.partitionBy("user_id")
        user_offset = (
            residual_sum.over(user_window) / num_ratings.over(user_window) / shrinkage
        )
        offset_aggregates = [
            num_ratings.alias("num_ratings"),
            (residual_sum / num_ratings / shrinkage).alias("offset"),
        ]

        with_user_offsets = pairs.withColumn("offset", lit(0.0))
        for _ in range(iterations):
            movie_offsets = checkpoint(
                with_user_offsets.groupBy("movie_id").agg(*offset_aggregates)
            )
            lookup = broadcast_if_small(
                movie_offsets.drop("num_ratings"), _BYTES_PER_OFFSET * num_movies
            )
            with_movie_offsets = pairs.join(lookup, "movie_id")
            with_user_offsets = with_movie_offsets.withColumn("offset", user_offset)
        user_offsets = checkpoint(
            with_movie_offsets.groupBy("user_id").agg(*offset_aggregates)
        )

    def compute_adjusted_means(kind: str, offsets: DataFrame) -> DataFrame:
        columns = [lit(kind), f"{kind}_id", "num_ratings", col("offset") + global_mean]
        return offsets.select(columns).toDF(
            "kind", "id", "num_ratings", "adjusted_mean"
        )

    return compute_adjusted_means("user", user_offsets).unionByName(
        compute_adjusted_means("movie", movie_offsets)
    )
