"""DuckDB SQL equivalents of the queries in :mod:`shelfrank.queries.quality`."""

from shelfrank.queries.inputs_sql import (
    EVENTS,
    INTERACTION_COLUMNS_SQL,
    PRODUCT_COLUMNS_SQL,
    parse_number_sql,
    null_count_sql,
    parse_timestamp_sql,
)

_BAD_RATING = f"({parse_number_sql('rating')} BETWEEN 1 AND 5) IS NOT TRUE"
_BAD_TIME = f"{parse_timestamp_sql('event_timestamp')} IS NULL"
_BAD_PRICE = f"({parse_number_sql('price')} > 0) IS NOT TRUE"
_BAD_POPULARITY = (
    f"({parse_number_sql('popularity_score')} BETWEEN 0 AND 5) IS NOT TRUE"
)


def _common_metrics_sql(columns: str) -> str:
    return f"""count(*) AS row_count, CAST(coalesce(sum({null_count_sql(columns)}), 0) AS BIGINT) AS missing_values,
               count(*) - count(DISTINCT ({columns})) AS duplicate_rows"""


def _matching_labels_sql(conditions: dict[str, str]) -> str:
    cases = ", ".join(
        f"CASE WHEN {condition} THEN '{label}' END"
        for label, condition in conditions.items()
    )
    return f"[text FOR text IN [{cases}] IF text IS NOT NULL]"


def _quarantine_sql(
    table: str, order_by: str, columns: str, value_checks: dict[str, str]
) -> str:
    checks = {
        "missing_value": f"{null_count_sql(columns)} > 0",
        "duplicate": "copy_no > 1",
        **value_checks,
    }
    return f"""
    SELECT {order_by}, {columns}, {_matching_labels_sql(checks)} AS reasons
    FROM (SELECT *, row_number() OVER (PARTITION BY {columns} ORDER BY {order_by}) AS copy_no FROM {table})
    WHERE len(reasons) > 0
    """


_INTERACTION_ISSUES = {
    "Missing values detected in interactions data": "missing_values > 0",
    "Duplicate interaction rows detected": "duplicate_rows > 0",
    "Ratings outside allowed range 1-5": "invalid_rating_values > 0",
    "Missing user_id values": "count(user_id) < count(*)",
    "Missing product_id values": "count(product_id) < count(*)",
    "Invalid or missing event_timestamp values": "invalid_timestamps > 0",
}
_PRODUCT_ISSUES = {
    "Missing values detected in products data": "missing_values > 0",
    "Duplicate product rows detected": "duplicate_rows > 0",
    "Missing product_id values": "count(product_id) < count(*)",
    "Missing category values": "count(category) < count(*)",
    "Invalid price values": "invalid_price_values > 0",
    "Invalid popularity_score values": "invalid_popularity_values > 0",
}

_INTERACTION_METRICS = f"""
{_common_metrics_sql(INTERACTION_COLUMNS_SQL)}, count(*) FILTER ({_BAD_RATING}) AS invalid_rating_values,
invalid_rating_values = 0 AS rating_range_ok, count(*) FILTER ({_BAD_TIME}) AS invalid_timestamps
"""


def product_metrics_sql() -> str:
    """Build the SQL aggregates that compute quality metrics for product records with string-typed values."""
    return f"""
    {_common_metrics_sql(PRODUCT_COLUMNS_SQL)}, count(*) FILTER ({_BAD_PRICE}) AS invalid_price_values,
    count(*) FILTER ({_BAD_POPULARITY}) AS invalid_popularity_values, {_matching_labels_sql(_PRODUCT_ISSUES)} AS issues
    """


VALIDATE_INTERACTIONS = f"""
SELECT {_INTERACTION_METRICS}, {_matching_labels_sql(_INTERACTION_ISSUES)} AS issues FROM raw_interactions
"""

VALIDATE_PRODUCTS = f"SELECT {product_metrics_sql()} FROM raw_products"

DAILY_QUALITY_METRICS = f"""
WITH days AS (SELECT CAST(received_at AS DATE) AS ingest_date, {_INTERACTION_METRICS} FROM raw_interactions GROUP BY 1)
SELECT ingest_date,
       unnest(['rows', 'missing_values', 'duplicate_rows', 'invalid_rating_values', 'invalid_timestamps']) AS metric,
       unnest([row_count, missing_values, duplicate_rows, invalid_rating_values, invalid_timestamps]) AS metric_value
FROM days
"""

QUALITY_GATE = f"""
WITH results AS (
    SELECT 'interactions' AS dataset, * FROM ({VALIDATE_INTERACTIONS})
    UNION ALL BY NAME SELECT 'products' AS dataset, * FROM ({VALIDATE_PRODUCTS})
)
SELECT dataset, row_count, missing_values, duplicate_rows, CAST(len(issues) AS INTEGER) AS issue_count,
       2 AS datasets_checked, sum(len(issues)) OVER () = 0 AS passed
FROM results
"""

QUARANTINE_INTERACTIONS = _quarantine_sql(
    "raw_interactions",
    "row_seq",
    INTERACTION_COLUMNS_SQL,
    {"invalid_rating": _BAD_RATING, "invalid_timestamp": _BAD_TIME},
)

QUARANTINE_PRODUCTS = _quarantine_sql(
    "raw_products",
    "record_seq",
    PRODUCT_COLUMNS_SQL,
    {"invalid_price": _BAD_PRICE, "invalid_popularity": _BAD_POPULARITY},
)

CATALOG_KEY_AUDIT = f"""
WITH {EVENTS},
rated AS (SELECT product_id, count(*) AS uses FROM events GROUP BY ALL),
listed AS (
    SELECT product_id, count(*) AS records, count(DISTINCT (name, category, price, popularity_score)) AS variants
    FROM raw_products WHERE product_id IS NOT NULL GROUP BY ALL
)
SELECT product_id,
       CASE WHEN records IS NULL THEN 'unlisted' WHEN variants > 1 THEN 'conflicting'
            WHEN records > 1 THEN 'repeated' WHEN uses IS NULL THEN 'unrated' END AS finding,
       coalesce(uses, 0) AS event_count, coalesce(records, 0) AS record_count, coalesce(variants, 0) AS variant_count,
       event_count * greatest(record_count, 1) AS joined_rows
FROM rated FULL JOIN listed USING (product_id) WHERE finding IS NOT NULL
"""
