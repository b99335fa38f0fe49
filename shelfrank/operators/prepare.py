"""Preprocessing: join product data to events, impute missing values, encode categories and standardise numeric columns.

An event produces one prepared row per matching catalogue record, or a single row if there is no match. Statistics are
defined over those rows, but depend on the events only through per-product counts. They are therefore computed on the
catalogue, weighted by those counts, and the events are joined once, at the end, to the encoded product records.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.functions.times import to_timestamp
from shelfrank.operators.events import as_number, to_rating_events
from shelfrank.operators.joins import SaltedFacts, lookup_join, materialize_with_size
from shelfrank.operators.ordering import last_per_key, with_row_index
from shelfrank.operators.scaling import ScalingStats, fit_scaling_stats
from shelfrank.runtime import materialize, run_concurrently
from shelfrank.schemas import INTERACTION_COLUMNS, PRODUCT_COLUMNS

UNKNOWN_CATEGORY = "Unknown"
MISSING_RECORD_SEQ = -1
SCALED_COLUMNS = {"price": "price_scaled", "popularity_score": "popularity_scaled"}
ROW_ORDER = ("row_seq", "record_seq")
PREPARED_COLUMNS = (
    *ROW_ORDER,
    *INTERACTION_COLUMNS,
    "name",
    "category",
    *SCALED_COLUMNS,
    "category_code",
    *SCALED_COLUMNS.values(),
)


def parse_products(products: DataFrame) -> DataFrame:
    """Drop catalogue records with a null id, and parse price and popularity as numbers."""
    numeric_cols = {name: as_number(products, name) for name in SCALED_COLUMNS}
    return products.where(F.col("product_id").isNotNull()).withColumns(numeric_cols)


def get_latest_products(products: DataFrame) -> DataFrame:
    """Return the latest record for each product id, with price and popularity parsed as numbers."""
    return last_per_key(parse_products(products), ["product_id"], ["record_seq"])


def count_product_events(events: DataFrame) -> DataFrame:
    """Count the events for each product, as column ``weight``."""
    return events.groupBy("product_id").agg(F.count("*").alias("weight"))


def build_weighted_catalog(weights: DataFrame, products: DataFrame) -> DataFrame:
    """Join per-product ``weights``, such as those from :func:`count_product_events`, to their catalogue records.

    Products missing from the catalogue get a placeholder record. Null categories become ``Unknown``. Both tables
    grow with the catalogue, so they are joined on the executors and neither is broadcast.
    """
    weights = materialize(weights)
    matched = SaltedFacts(
        parse_products(products), ["product_id"], salt="record_seq"
    ).join(weights, "inner")
    unmatched = weights.join(
        products.select("product_id").distinct().hint("merge"), "product_id", "anti"
    )
    records = matched.unionByName(unmatched, allowMissingColumns=True)
    return materialize(
        records.fillna({"record_seq": MISSING_RECORD_SEQ, "category": UNKNOWN_CATEGORY})
    )


def fit_scalings(catalog: DataFrame) -> dict[str, ScalingStats]:
    """Fit price and popularity scaling statistics on the output of :func:`build_weighted_catalog`."""
    return fit_scaling_stats(catalog, list(SCALED_COLUMNS))


def fit_category_codes(catalog: DataFrame) -> DataFrame:
    """Index the categories of a weighted catalogue from 0 in code-point order, and include their ``row_count``."""
    categories = catalog.groupBy("category").agg(F.sum("weight").alias("row_count"))
    indexed = with_row_index(categories, ["category"], "category_code")
    return indexed.select("category", F.col("category_code").cast("int"), "row_count")


@dataclass(frozen=True)
class Encoding:
    """Fitted scaling statistics and category codes. Reuse them to transform new data consistently."""

    scalings: Mapping[str, ScalingStats]
    categories: DataFrame

    @classmethod
    def fit(cls, catalog: DataFrame) -> Self:
        """Fit the encoding on the output of :func:`build_weighted_catalog`."""
        return cls(
            *run_concurrently(
                catalog.sparkSession,
                lambda: fit_scalings(catalog),
                lambda: fit_category_codes(catalog),
            )
        )

    def apply(self, catalog: DataFrame) -> DataFrame:
        """Impute, scale and encode product records. Unseen categories get a null code."""
        codes = materialize_with_size(
            self.categories.select("category", "category_code")
        )
        encoded = lookup_join(catalog, codes, "category", "left", salt="product_id")
        for name, scaled_name in SCALED_COLUMNS.items():
            scaling, value = self.scalings[name], F.col(name)
            encoded = encoded.withColumns(
                {scaled_name: scaling.standardize(value), name: scaling.fill(value)}
            )
        return encoded


def prepare(
    interactions: DataFrame, products: DataFrame, encoding: Encoding | None = None
) -> DataFrame:
    """Build the prepared rows, keyed by ``row_seq`` and ``record_seq``, fitting an encoding unless one is given.

    Extra columns in either table are dropped.
    """
    events = to_rating_events(interactions.select("row_seq", *INTERACTION_COLUMNS))
    if dict(events.dtypes)["event_timestamp"] == "string":
        events = events.withColumn(
            "event_timestamp", to_timestamp(F.col("event_timestamp"))
        )
    catalog = build_weighted_catalog(
        count_product_events(events), products.select("record_seq", *PRODUCT_COLUMNS)
    )
    encoded_catalog = materialize_with_size(
        (encoding or Encoding.fit(catalog)).apply(catalog)
    )
    prepared = lookup_join(
        events,
        encoded_catalog,
        "product_id",
        "inner",
        salt="row_seq",
        lookup_salt="record_seq",
    )
    return prepared.select(*PREPARED_COLUMNS)


def repeated_ids(products: DataFrame) -> DataFrame:
    """Return the duplicate product ids, each with its record count as ``weight``."""
    record_counts = products.groupBy("product_id").agg(F.count("*").alias("weight"))
    return materialize_with_size(record_counts.where(F.col("weight") > 1))


def build_weighted_events(
    interactions: DataFrame, products: DataFrame, duplicate_ids: DataFrame | None = None
) -> DataFrame:
    """Return the events, each with the number of prepared rows it produces as ``weight``.

    This can replace :func:`prepare` for counts and mean ratings, and joins only the duplicate product ids.
    Pass the :func:`repeated_ids` of ``products`` as ``duplicate_ids`` to avoid recomputing them.
    """
    if duplicate_ids is None:
        duplicate_ids = repeated_ids(products)
    events = lookup_join(
        to_rating_events(interactions),
        duplicate_ids,
        "product_id",
        "left",
        salt="row_seq",
    )
    return events.fillna({"weight": 1})


def audit_catalog_keys(interactions: DataFrame, products: DataFrame) -> DataFrame:
    """Report product ids that are missing from the catalogue, cause join fan-out, or have no rating events."""
    event_counts = (
        to_rating_events(interactions)
        .groupBy("product_id")
        .agg(F.count("*").alias("event_count"))
    )
    record_counts = (
        products.where(F.col("product_id").isNotNull())
        .groupBy("product_id", "name", "category", *SCALED_COLUMNS)
        .count()
        .groupBy("product_id")
        .agg(F.sum("count").alias("record_count"), F.count("*").alias("variant_count"))
    )
    finding = (
        F.when(F.col("record_count") == 0, "unlisted")
        .when(F.col("variant_count") > 1, "conflicting")
        .when(F.col("record_count") > 1, "repeated")
        .when(F.col("event_count") == 0, "unrated")
    )
    return (
        event_counts.join(record_counts, "product_id", "full")
        .fillna(0)
        .select(
            "product_id",
            finding.alias("finding"),
            "event_count",
            "record_count",
            "variant_count",
        )
        .withColumn(
            "joined_rows", F.col("event_count") * F.greatest("record_count", F.lit(1))
        )
        .where(F.col("finding").isNotNull())
    )
