"""Shared helpers for loading job inputs from a data directory."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.functions.times import EPOCH
from shelfrank.model.factors import FactorModel
from shelfrank.operators.events import to_rating_events
from shelfrank.operators.split import Ratings, hold_out_last_liked
from shelfrank.runtime import run_concurrently, scratch_path
from shelfrank.sources.datasets import FilmFiles, ShopExports, ShopTables
from shelfrank.sources.tables import read_table, table_path


def read_shop_tables(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read the raw interaction and product tables."""
    return read_table(spark, data_dir, "raw_interactions"), read_table(
        spark, data_dir, "raw_products"
    )


def shop_dataset(data_dir: str) -> ShopTables:
    """Return the raw interaction and product tables as a dataset for ingestion."""
    return ShopTables(
        table_path(data_dir, "raw_interactions"), table_path(data_dir, "raw_products")
    )


def events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load rating events: the raw interactions with a non-null user, product and rating."""
    return to_rating_events(read_table(spark, data_dir, "raw_interactions"))


def load_holdout_ratings(spark: SparkSession, data_dir: str) -> Ratings:
    """Load the ratings, holding out each user's last positive event for testing."""
    return Ratings.of(hold_out_last_liked(events(spark, data_dir)))


def load_deployed_model(
    spark: SparkSession, data_dir: str, ratings: Ratings
) -> FactorModel:
    """Build a model from the deployed factors and the seen user-product pairs in ``ratings``."""
    user_factors, product_factors = (
        read_table(spark, data_dir, name) for name in ("model_users", "model_products")
    )
    return FactorModel(user_factors, product_factors, ratings.seen)


def get_max_timestamp(df: DataFrame, column: str) -> datetime:
    """Return a column's maximum timestamp, or ``EPOCH`` if none. Used as the run time for jobs on recorded data."""
    return df.agg(F.max(column)).first()[0] or EPOCH


def create_scratch_film_files(spark: SparkSession, quoted: bool = False) -> FilmFiles:
    """Return a ``FilmFiles`` dataset with paths in the shared scratch directory."""
    base_dir = scratch_path(spark, "films")
    return FilmFiles(f"{base_dir}/ratings", f"{base_dir}/films", quoted)


def create_scratch_shop_exports(spark: SparkSession) -> ShopExports:
    """Return a ``ShopExports`` dataset with paths in the shared scratch directory."""
    base_dir = scratch_path(spark, "exports")
    return ShopExports(f"{base_dir}/interactions", f"{base_dir}/products")


def film_files(spark: SparkSession, data_dir: str) -> FilmFiles:
    """Write the raw rating and film tables as delimited files and return the dataset."""
    films = create_scratch_film_files(spark, quoted=True)
    run_concurrently(
        spark,
        lambda: films.write_ratings(
            read_table(spark, data_dir, "raw_ratings"), order_by="line_seq"
        ),
        lambda: films.write_films(read_table(spark, data_dir, "raw_films")),
    )
    return films
