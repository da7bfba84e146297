"""ALS matrix factorisation: training, prediction and evaluation."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    lit,
    sequence,
    sqrt,
    transform,
    try_divide,
    when,
    xxhash64,
)

from reelwright.distribution.partitioning import (
    lookup_join,
    salted_join,
    unique_key_join,
)
from reelwright.functions.vectors import dot
from reelwright.operators.rating_matrix import PAIRS_PER_BLOCK, RatingMatrix
from reelwright.operators.ratings import SEED, complete_ratings
from reelwright.operators.tall_matrix import TallMatrix, lay_out
from reelwright.session import run_concurrently
from reelwright.sources.folders import (
    checkpoint,
    checkpoint_and_release,
    materialize,
    materialize_bucketed,
)

REGULARISATION = 0.08


@dataclass(frozen=True)
class ALSConfig:
    """ALS training parameters. Regularisation is weighted by rating count (Zhou et al., 2008).

    ``pairs_per_block`` does not change the model. Larger blocks mean fewer tasks and less shuffle;
    a task needs up to ``8 * rank`` bytes for each pair.
    """

    rank: int = 64
    iterations: int = 10
    regularisation: float = REGULARISATION
    seed: int = SEED
    pairs_per_block: int = PAIRS_PER_BLOCK

    def __post_init__(self) -> None:
        if min(self.rank, self.iterations, self.regularisation) <= 0:
            raise ValueError(
                f"Rank, iterations and regularisation must be positive: {self}"
            )


@dataclass(frozen=True)
class FactorModel:
    """Non-negative latent factors (``features``), keyed by ``user_id`` and by ``movie_id``."""

    users: DataFrame
    movies: DataFrame

    @classmethod
    def from_solutions(
        cls, user_factors: DataFrame, movie_factors: DataFrame
    ) -> "FactorModel":
        """Build a model from the solved user and movie factors of a rating matrix."""
        columns = ["id", col("features").cast("array<float>"), "num_ratings"]
        return cls(
            user_factors.select(columns).toDF("user_id", "features", "num_trained"),
            movie_factors.select(columns).toDF("movie_id", "features", "num_trained"),
        )


def fit_model(
    ratings: DataFrame, config: ALSConfig = ALSConfig(), output_dir: str | None = None
) -> FactorModel:
    """Fit an explicit-feedback, non-negative ALS model to the complete rows of ``ratings``.

    Both factor tables include ``num_trained``, the number of training rows per id. They are written
    under ``output_dir`` if given, otherwise to temporary storage that lasts until the application ends.
    """
    with lay_out(
        ratings, config.rank, pairs_per_block=config.pairs_per_block
    ) as matrix:
        return fit_model_from_matrix(matrix, config, output_dir)


def fit_model_from_matrix(
    matrix: RatingMatrix | TallMatrix, config: ALSConfig, output_dir: str | None = None
) -> FactorModel:
    """Like :func:`fit_model`, but use a prebuilt rating matrix that can be shared across fits."""
    init_factors = partial(_random_vector, config)
    movie_factors = checkpoint_and_release(
        matrix.first_movies(init_factors, config.regularisation)
    )
    for _ in range(config.iterations - 1):
        movie_factors = checkpoint_and_release(
            matrix.next_movies(movie_factors, config.regularisation)
        )
    user_factors = matrix.users(movie_factors, config.regularisation)
    model = FactorModel.from_solutions(user_factors, movie_factors)
    write_users = materialize
    if isinstance(matrix, TallMatrix):
        write_users = partial(
            materialize_bucketed, key="user_id", buckets=matrix.user_buckets
        )
    writes = partial(write_users, model.users, output_dir), partial(
        materialize, model.movies, output_dir
    )
    return FactorModel(*run_concurrently(user_factors.sparkSession, *writes))


def fold_in_users(
    ratings: DataFrame, model: FactorModel, regularisation: float = REGULARISATION
) -> DataFrame:
    """Compute factors for users missing from the model, using their ratings of known movies.

    ``loss`` is the objective each user's vector minimises: squared error plus the L2 penalty.
    """
    known_movies = model.movies.select("movie_id")
    known_movie_ratings = checkpoint(
        lookup_join(ratings, known_movies, "movie_id", "left_semi")
    )
    new_user_ratings = salted_join(
        known_movie_ratings, model.users.select("user_id"), "user_id", "left_anti"
    )
    with RatingMatrix(new_user_ratings) as matrix:
        movie_factors = matrix.ids("movie").join(
            model.movies.withColumnRenamed("movie_id", "id"), "id"
        )
        user_factors = checkpoint(matrix.solve("user", movie_factors, regularisation))
    penalty = regularisation * col("num_ratings") * dot("features", "features")
    loss = col("squared_error") + penalty
    return user_factors.select(
        col("id").alias("user_id"), "num_ratings", loss.alias("loss"), "features"
    )


def predict(
    pairs: DataFrame, model: FactorModel, keep_unknown: bool = False
) -> DataFrame:
    """Add an unclipped ``prediction`` to user-movie pairs. Assumes few duplicate pairs.

    Rows whose user or movie has no factors are dropped, or get null with ``keep_unknown``.
    """
    how = "left" if keep_unknown else "inner"
    scored = _with_prediction(
        pairs.join(_user_factors(model), "user_id", how), model, how
    )
    return scored.select(*pairs.columns, "prediction")


def predict_rows(ratings: DataFrame, model: FactorModel) -> DataFrame:
    """Like :func:`predict`, but for raw ratings that may be heavily skewed by user."""
    scored = _with_prediction(
        unique_key_join(ratings, _user_factors(model), "user_id"), model, "inner"
    )
    return scored.select(*ratings.columns, "prediction")


def prediction_error_aggregates(prediction: Column | None = None) -> list[Column]:
    """Return ``rmse`` and ``mae`` aggregates over rows that have a rating and a prediction."""
    error = (col("prediction") if prediction is None else prediction) - col("rating")
    return [sqrt(avg(error * error)).alias("rmse"), avg(F.abs(error)).alias("mae")]


def aggregate_errors(
    ratings: DataFrame, model: FactorModel, group_keys: Sequence[str] = ()
) -> DataFrame:
    """Compute the counts and error sums for :func:`error_metrics`; they are additive across batches.

    Duplicates are pre-aggregated before the joins, so a hot user contributes only distinct ratings.
    """
    rating_counts = (
        complete_ratings(ratings)
        .groupBy(*group_keys, "user_id", "movie_id", "rating")
        .count()
    )
    error, row_count = col("error"), col("count")
    return (
        predict(rating_counts, model, keep_unknown=True)
        .withColumn("error", F.abs(col("prediction") - col("rating")))
        .groupBy(*group_keys)
        .agg(
            F.sum(row_count).alias("num_ratings"),
            F.sum(when(error.isNotNull(), row_count)).alias("scored"),
            F.sum(row_count * error * error).alias("squared_error"),
            F.sum(row_count * error).alias("absolute_error"),
        )
        .fillna(0, ["num_ratings", "scored"])
    )


def error_metrics() -> list[Column]:
    """Derive ``rmse`` and ``mae`` from :func:`aggregate_errors`; null if no rows were scored."""
    return [
        sqrt(try_divide("squared_error", "scored")).alias("rmse"),
        try_divide("absolute_error", "scored").alias("mae"),
    ]


def evaluate_model(ratings: DataFrame, model: FactorModel) -> DataFrame:
    """Return one row with the counts of scored and dropped complete ratings, plus RMSE and MAE."""
    dropped = (col("num_ratings") - col("scored")).alias("dropped")
    return aggregate_errors(ratings, model).select("scored", dropped, *error_metrics())


def _user_factors(model: FactorModel) -> DataFrame:
    return model.users.select("user_id", col("features").alias("taste"))


def _with_prediction(
    with_user_factors: DataFrame, model: FactorModel, how: str
) -> DataFrame:
    movie_factors = model.movies.select("movie_id", col("features").alias("traits"))
    joined = lookup_join(with_user_factors, movie_factors, "movie_id", how)
    return joined.withColumn("prediction", dot("taste", "traits"))


def _random_vector(config: ALSConfig, user: Column) -> Column:
    """Generate a non-negative vector of roughly unit norm, deterministic for a given user and seed."""
    scale = (3 / config.rank) ** 0.5 / 2.0**63

    def random_component(position: Column) -> Column:
        return F.abs(xxhash64(lit(config.seed), user, position) * scale).cast("float")

    return transform(sequence(lit(1), lit(config.rank)), random_component)
