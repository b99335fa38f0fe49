"""Convert film ratings and metadata into the interactions and products tables."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfrank.functions.numbers import sum_columns, nan_to_null, round_to_cents
from shelfrank.functions.times import from_epoch_seconds
from shelfrank.runtime import materialize
from shelfrank.schemas import GENRE_COLUMNS, GENRES

# Films have no price, so one is derived from a base price, one of 20 id-based tiers, and a surcharge per genre.
BASE_PRICE = 4.99
PRICE_STEP = 0.75
PRICE_STEPS = 20
GENRE_SURCHARGE = 0.25
# Popularity is a weighted average of the rating count, scaled to 0-5, and the mean rating.
VOLUME_WEIGHT = 0.7
RATING_WEIGHT = 0.3
TOP_SCORE = 5


def build_film_interactions(ratings: DataFrame) -> DataFrame:
    """Convert each rating to a purchase interaction, with one session per user. Extra columns are placed first."""
    user_id = F.col("user_id").cast("string")
    return ratings.select(
        *ratings.drop("user_id", "item_id", "rating", "epoch_seconds").columns,
        user_id.alias("user_id"),
        F.col("item_id").cast("string").alias("product_id"),
        nan_to_null(F.col("rating")).alias("rating"),
        from_epoch_seconds(F.col("epoch_seconds")).alias("event_timestamp"),
        F.lit(1).alias("purchase_flag"),
        F.concat(user_id, F.lit("-session")).alias("session_id"),
    )


def compute_film_rating_stats(ratings: DataFrame) -> DataFrame:
    """Compute ``rating_count``, ``average_rating`` and the combined ``popularity_score`` for each rated film."""
    rating = nan_to_null(F.col("rating"))
    stats = materialize(
        ratings.where(F.col("item_id").isNotNull())
        .groupBy("item_id")
        .agg(
            F.count(rating).alias("rating_count"), F.avg(rating).alias("average_rating")
        )
    )
    normalized_volume = F.try_divide(
        "rating_count", stats.agg(F.max("rating_count")).scalar()
    )
    score = VOLUME_WEIGHT * normalized_volume * TOP_SCORE + RATING_WEIGHT * F.col(
        "average_rating"
    )
    return stats.select(
        F.col("item_id").cast("string").alias("product_id"),
        "rating_count",
        "average_rating",
        round_to_cents(score).alias("popularity_score"),
    )


def primary_category(genre_flags: list[Column]) -> Column:
    """Return the first genre with the highest flag value, or ``Unknown`` if no flag is set."""
    return F.lit(list(GENRES))[
        F.array_position(F.array(*genre_flags), F.greatest(*genre_flags)) - 1
    ]


def derived_price(movie_id: Column, genre_flags: list[Column]) -> Column:
    """Derive a deterministic price from the film's id and genre count."""
    return round_to_cents(
        BASE_PRICE
        + PRICE_STEP * F.pmod(movie_id, PRICE_STEPS)
        + GENRE_SURCHARGE * sum_columns(genre_flags)
    )


def build_film_catalog(films: DataFrame, ratings: DataFrame) -> DataFrame:
    """Build one product record per film. Unrated films get a popularity score of 0."""
    genre_flags = [
        F.coalesce(F.col(name).cast("bigint"), F.lit(0)) for name in GENRE_COLUMNS
    ]
    products = films.select(
        F.col("movie_id").cast("string").alias("product_id"),
        F.col("title").alias("name"),
        primary_category(genre_flags).alias("category"),
        derived_price(F.col("movie_id"), genre_flags).alias("price"),
    )
    popularity = compute_film_rating_stats(ratings).select(
        "product_id", "popularity_score"
    )
    # Both sides have one row per film, so broadcasting through the driver would not avoid a larger shuffle.
    return products.join(popularity.hint("merge"), "product_id", "left").fillna(
        {"popularity_score": 0.0}
    )
