"""Preparing ratings: parsing deliveries, merging, auditing, splitting and sampling."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    desc_nulls_last,
    get,
    isnotnull,
    isnull,
    lit,
    pmod,
    replace,
    split,
    stack,
    struct,
    when,
    xxhash64,
)

from reelwright.distribution.partitioning import (
    KeySet,
    lookup_join,
    repartition_if_small,
)
from reelwright.distribution.ranking import (
    smallest_n_rows,
    top_n_for_keys,
    top_n_per_group,
)
from reelwright.functions.times import utc_date
from reelwright.sources.csv_files import RATINGS_HEADER

RATING_COLUMNS = ("user_id", "movie_id", "rating", "rated_at")
LIKE_THRESHOLD = 4.0
HISTORY_LENGTH = 10
TEST_FRACTION = 0.2
SEED = 42
SAMPLE_USERS = 20_000
SAMPLE_ROWS = 300_000

# The fields of a delivered line in order, each with its type and the text it may hold.
_LINE_FIELDS = {
    "user_id": ("bigint", "[0-9]{1,18}"),
    "movie_id": ("bigint", "[0-9]{1,18}"),
    "rating": ("double", r"-?[0-9]+(?:\.[0-9]+)?"),
    "rated_at": ("bigint", "[0-9]{0,18}"),
}


def is_complete() -> Column:
    """Whether a row has a user, a movie and a rating."""
    return isnotnull("user_id") & isnotnull("movie_id") & isnotnull("rating")


def complete_ratings(ratings: DataFrame) -> DataFrame:
    """The rows that have a user, a movie and a rating, repeats included."""
    return ratings.filter(is_complete())


def liked_ratings(ratings: DataFrame, threshold: float) -> DataFrame:
    """The complete rows with a rating of at least ``threshold``."""
    return complete_ratings(ratings).filter(col("rating") >= threshold)


def count_rows_per_id(pairs: DataFrame) -> DataFrame:
    """The ``count`` of rows of each user and each movie, as ``kind`` and ``id``, in one pass."""
    sides = stack(lit(2), lit("user"), "user_id", lit("movie"), "movie_id")
    return pairs.select(sides.alias("kind", "id")).groupBy("kind", "id").count()


def parse_rating_lines(lines: DataFrame) -> DataFrame:
    """Add ``accepted`` and the four typed values to delivered CSV lines.

    Headers and empty lines are left out. A line is accepted if it has exactly the four fields,
    each bare or in one pair of quotes; otherwise its values are null.
    """
    layout = ",".join(f'(?:{text}|"{text}")' for _, text in _LINE_FIELDS.values())
    fields = when(col("accepted"), split(replace("line", lit('"')), ","))
    values = {
        name: get("fields", index).try_cast(kind)
        for index, (name, (kind, _)) in enumerate(_LINE_FIELDS.items())
    }
    return (
        repartition_if_small(lines)
        .filter(~col("line").isin("", ",".join(RATINGS_HEADER)))
        .withColumn("accepted", col("line").rlike(rf"\A{layout}\z"))
        .withColumn("fields", fields)
        .withColumns(values)
        .drop("fields")
    )


def latest_ratings(ratings: DataFrame) -> DataFrame:
    """Each user's newest rating of each movie. No time is oldest; a tie goes to the higher one."""
    order = [desc_nulls_last("rated_at"), desc("rating")]
    newest = top_n_per_group(
        complete_ratings(ratings), ["user_id", "movie_id"], order, 1
    )
    return newest.select(*RATING_COLUMNS)


def merge_latest_ratings(stored: DataFrame, delivered: DataFrame) -> DataFrame:
    """Merge delivered ratings into a table of :func:`latest_ratings` with an ``action`` column.

    A delivered rating wins unless the stored one is newer. ``action`` says what all deliveries so
    far have done to the pair: inserted it, updated it or kept it. So neither the order of the
    deliveries nor repeating one changes the table.
    """
    keys = ["user_id", "movie_id"]
    before = stored.select(*keys, struct("rating", "rated_at", "action").alias("old"))
    news = latest_ratings(delivered).select(
        *keys, struct("rating", "rated_at").alias("new")
    )
    old, new = col("old"), col("new")
    new_wins = new.isNotNull() & (
        old.rated_at.isNull() | (new.rated_at >= old.rated_at)
    )
    action = when(old.isNull() | (old.action == "inserted"), "inserted").otherwise(
        "updated"
    )
    winner = when(new_wins, new.withField("action", action)).otherwise(old)
    return (
        before.join(news, keys, "full")
        .withColumn("winner", winner)
        .select(*keys, "winner.*")
    )


def audit_ratings(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Count each year's incomplete, off-scale, unknown and repeated rows.

    Year 0 holds the rows without a usable time.
    """

    def rows_where(condition: Column, beyond: int = 0) -> Column:
        return F.sum(when(condition, col("num_rows") - beyond).otherwise(0))

    half_stars = [step / 2 for step in range(1, 11)]
    year = coalesce(F.year(utc_date(col("rated_at"))), lit(0))
    pairs = (
        ratings.groupBy(*RATING_COLUMNS)
        .agg(count("*").alias("num_rows"))
        .groupBy(year.alias("year"), "user_id", "movie_id")
        .agg(
            F.sum("num_rows").alias("num_rows"),
            rows_where(~is_complete()).alias("incomplete"),
            rows_where(~col("rating").isin(half_stars)).alias("off_scale"),
            F.sum(col("num_rows") - 1).alias("copies"),
        )
    )
    catalog = movies.select("movie_id", lit(True).alias("known"))
    has_both_ids = isnotnull("user_id") & isnotnull("movie_id")
    return (
        lookup_join(pairs, catalog, "movie_id", "left")
        .groupBy("year")
        .agg(
            F.sum("num_rows").alias("num_rows"),
            F.sum("incomplete").alias("incomplete"),
            F.sum("off_scale").alias("off_scale"),
            rows_where(isnotnull("movie_id") & isnull("known")).alias("unknown_movie"),
            F.sum("copies").alias("copies"),
            rows_where(has_both_ids, beyond=1).alias("repeated_pairs"),
        )
    )


def with_split_label(
    ratings: DataFrame, test_share: float = TEST_FRACTION, seed: int = SEED
) -> DataFrame:
    """Add ``side``: 'test' for a random ``test_share`` of the rows and 'train' for the rest.

    The draw is a seeded hash of the row. Unlike ``randomSplit`` it does not depend on partitioning
    or on task retries, and copies of a row cannot leak from one side to the other.
    """
    steps = 1 << 30
    draw = pmod(xxhash64(lit(seed), *ratings.columns), lit(steps)) / steps
    return ratings.withColumn(
        "side", when(draw < test_share, "test").otherwise("train")
    )


def split_ratings(
    ratings: DataFrame, test_share: float = TEST_FRACTION, seed: int = SEED
) -> tuple[DataFrame, DataFrame]:
    """The complete rows as a training set and a test set; see :func:`label_split`."""
    labelled = with_split_label(complete_ratings(ratings), test_share, seed)
    is_test = col("side") == "test"
    return labelled.filter(~is_test).drop("side"), labelled.filter(is_test).drop("side")


def sample_users(ratings: DataFrame, limit: int = SAMPLE_USERS) -> DataFrame:
    """The ``limit`` lowest user ids: a repeatable choice of users for a limited run."""
    return smallest_n_rows(
        ratings.select("user_id").filter(isnotnull("user_id")).distinct(), limit
    )


def sample_ratings(ratings: DataFrame, limit: int = SAMPLE_ROWS) -> DataFrame:
    """The first ``limit`` rows by user, movie, time and rating, so that users stay whole."""
    in_key_order = ratings.select("user_id", "movie_id", "rated_at", "rating")
    return smallest_n_rows(in_key_order, limit).select(*RATING_COLUMNS)


def user_history(
    ratings: DataFrame,
    users: DataFrame,
    length: int = HISTORY_LENGTH,
    liked: float = LIKE_THRESHOLD,
) -> DataFrame:
    """The best-liked movies of the users that occur in ``users``; repeats each take a place."""
    rows = liked_ratings(ratings, liked).select("user_id", "movie_id", "rating")
    best = top_n_for_keys(
        rows, KeySet.of(users, "user_id"), [desc("rating"), "movie_id"], length
    )
    return best.select("user_id", "rank_pos", "movie_id", "rating")
