"""Rating events: interactions with a user, a product and a rating. They are the input to all post-validation stages."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfrank.functions.numbers import nan_to_null, to_decimal

PAIR = ("user_id", "product_id")
LIKED_RATING = 4.0


def as_number(df: DataFrame, col_name: str) -> Column:
    """Cast a string or numeric column of ``df`` to double. Non-numeric values and NaN become null."""
    column = F.col(col_name)
    return (
        to_decimal(column)
        if dict(df.dtypes)[col_name] == "string"
        else nan_to_null(column.cast("double"))
    )


def to_rating_events(interactions: DataFrame) -> DataFrame:
    """Drop interactions missing a user, product or rating, and cast the rating to double.

    Events whose rating is present but not numeric are kept with a null rating.
    """
    rating = as_number(interactions, "rating")
    input_rating = (
        F.col("rating") if dict(interactions.dtypes)["rating"] == "string" else rating
    )
    has_required_fields = (
        F.col("user_id").isNotNull()
        & F.col("product_id").isNotNull()
        & input_rating.isNotNull()
    )
    return interactions.where(has_required_fields).withColumn("rating", rating)


def is_liked(threshold: float = LIKED_RATING) -> Column:
    """Return whether an event's rating is at least ``threshold``; false for a null rating."""
    return F.coalesce(F.col("rating") >= threshold, F.lit(False))


def ingest_date() -> Column:
    """Return the UTC date on which an interaction was received."""
    return F.col("received_at").cast("date")


def union_entities(users: DataFrame, products: DataFrame) -> DataFrame:
    """Union user and product tables with the same non-key columns into one keyed by ``side`` and ``entity_id``."""

    def with_entity_key(df: DataFrame, side: str) -> DataFrame:
        id_col = f"{side}_id"
        return df.select(
            F.lit(side).alias("side"),
            F.col(id_col).alias("entity_id"),
            *df.drop(id_col).columns,
        )

    return with_entity_key(users, "user").unionByName(
        with_entity_key(products, "product")
    )
