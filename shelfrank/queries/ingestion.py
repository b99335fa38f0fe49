"""Queries that read, convert, export and land raw data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank import schemas
from shelfrank.functions.times import date_folder, time_literal
from shelfrank.operators.events import ingest_date
from shelfrank.operators.films import build_film_interactions, compute_film_rating_stats
from shelfrank.operators.joins import lookup_join
from shelfrank.plans.ingest import backfill, convert_film_files, ingest
from shelfrank.queries import inputs
from shelfrank.runtime import materialize, run_concurrently, scratch_path
from shelfrank.sources import files, uploads
from shelfrank.sources.tables import read_table, save_table, create_small_dataframe
from shelfrank.store.raw_zone import INTERACTIONS_SOURCE, RawZone

_MANIFEST_COLUMNS = ("source", "ingested_at", "date_folder", "file_format", "row_count")


def read_csv_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all uploaded interaction files into one typed DataFrame, even if their headers differ."""
    return uploads.parse_uploaded_interactions(
        read_table(spark, data_dir, "source_files")
    )


def read_json_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse readable product uploads into one typed DataFrame and save the paths of unreadable files."""
    parsed = materialize(
        uploads.parse_product_files(read_table(spark, data_dir, "source_files"))
    )
    save_table(
        uploads.unreadable_files(parsed), scratch_path(spark, "unreadable_files")
    )
    return uploads.extract_uploaded_products(parsed)


def normalize_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the tab-separated film rating files to interactions, numbered in file order."""
    films = inputs.create_scratch_film_files(spark)
    films.write_ratings(read_table(spark, data_dir, "raw_ratings"), order_by="line_seq")
    return build_film_interactions(films.read_ratings(spark))


def read_films_delimited(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the pipe-delimited Latin-1 film files and combine the 19 genre flags into an array column."""
    films = inputs.create_scratch_film_files(spark)
    films.write_films(read_table(spark, data_dir, "raw_films"))
    genre_columns = schemas.GENRE_COLUMNS
    return (
        films.read_films(spark)
        .withColumn("genre_flags", F.array(*genre_columns))
        .drop(*genre_columns)
    )


def item_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each film's rating count, average rating and the popularity score derived from both."""
    return compute_film_rating_stats(read_table(spark, data_dir, "raw_ratings"))


def convert_ratings_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the film files into shop exports, and return the product catalogue that was written."""
    exports = inputs.create_scratch_shop_exports(spark)
    convert_film_files(spark, inputs.film_files(spark, data_dir), exports)
    return files.read_json(spark, exports.products_path, schemas.PRODUCT)


def export_interactions_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the interactions as CSV twice, overwriting the first export, and read the result back."""
    interactions = read_table(spark, data_dir, "raw_interactions").drop("received_at")
    path = scratch_path(spark, "interactions_csv")
    for _ in range(2):
        files.write_csv(interactions, path)
    return files.read_csv(spark, path, interactions.schema, keep_empty=False)


def export_products_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the catalogue as JSON twice, overwriting the first export, and read the result back."""
    products = read_table(spark, data_dir, "raw_products")
    path = scratch_path(spark, "products_json")
    for _ in range(2):
        files.write_json(products, path)
    return files.read_json(spark, path, products.schema)


def ingest_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the film files and the latest feed poll, using its timestamp as the run time, and return the manifest."""
    responses = read_table(spark, data_dir, "api_responses")
    run_time = inputs.get_max_timestamp(responses, "polled_at")
    raw_zone = RawZone(spark, scratch_path(spark, "raw"))
    datasets = [inputs.film_files(spark, data_dir), inputs.shop_dataset(data_dir)]
    ingest(
        raw_zone,
        datasets,
        run_time,
        responses.where(F.col("polled_at") == time_literal(run_time)),
    )
    return raw_zone.manifest().select(*_MANIFEST_COLUMNS)


def ingest_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fall back to ingesting shop exports with the film files missing and the feed down, and return the manifest."""
    interactions, products = inputs.read_shop_tables(spark, data_dir)
    exports = inputs.create_scratch_shop_exports(spark)
    run_time, *_ = run_concurrently(
        spark,
        lambda: inputs.get_max_timestamp(interactions, "received_at"),
        lambda: files.write_csv(
            interactions.drop("received_at"), exports.interactions_path
        ),
        lambda: files.write_json(
            products.orderBy("record_seq").drop("record_seq"), exports.products_path
        ),
    )
    raw_zone = RawZone(spark, scratch_path(spark, "raw"))
    empty_responses = create_small_dataframe(spark, [], schemas.RESPONSE_SCHEMA)
    ingest(
        raw_zone,
        [inputs.create_scratch_film_files(spark), exports],
        run_time,
        empty_responses,
    )
    return raw_zone.manifest().select(*_MANIFEST_COLUMNS, "distinct_products")


def land_dated_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the interactions partitioned by ingest date, rerun the latest date, and summarise each partition."""
    interactions = read_table(spark, data_dir, "raw_interactions")
    latest_date = time_literal(
        inputs.get_max_timestamp(interactions, "received_at")
    ).cast("date")
    raw_zone = RawZone(spark, scratch_path(spark, "raw"))
    for batch in (interactions, interactions.where(ingest_date() == latest_date)):
        raw_zone.land_by_date(batch, INTERACTIONS_SOURCE, "csv", "received_at")
    return (
        raw_zone.read_dates(
            INTERACTIONS_SOURCE, "csv", interactions.drop("received_at").schema
        )
        .groupBy("ingest_date")
        .agg(
            F.count("*").alias("row_count"),
            F.min("row_seq").alias("first_seq"),
            F.max("row_seq").alias("last_seq"),
        )
        .select(
            F.concat(
                F.lit(f"{INTERACTIONS_SOURCE}/"), date_folder(F.col("ingest_date"))
            ).alias("folder"),
            "*",
        )
    )


def read_latest_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill daily batches and return the latest batch's interactions, flagging products found in its catalogue."""
    raw_zone = RawZone(spark, scratch_path(spark, "raw"))
    backfill(raw_zone, *inputs.read_shop_tables(spark, data_dir))
    ingested_at, _ = raw_zone.newest_batch()
    interactions, products = raw_zone.read_batch()
    catalog_keys = materialize(
        products.select("product_id", F.lit(True).alias("in_catalog")).distinct()
    )
    return lookup_join(
        interactions, catalog_keys, "product_id", "left", salt="row_seq"
    ).select(
        "row_seq",
        time_literal(ingested_at).cast("date").alias("ingest_date"),
        *schemas.INTERACTION_COLUMNS,
        F.col("in_catalog").isNotNull().alias("in_catalog"),
    )
