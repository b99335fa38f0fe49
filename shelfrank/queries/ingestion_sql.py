"""DuckDB SQL equivalents of the queries in :mod:`shelfrank.queries.ingestion`."""

from shelfrank.queries.inputs_sql import (
    INTERACTION_COLUMNS_SQL,
    RESPONSES,
    nan_as_null_sql,
)
from shelfrank.schemas import GENRE_COLUMNS, GENRES, INTERACTION_COLUMNS


def _empty_as_null_sql(*columns: str) -> str:
    return ", ".join(f"nullif({column}, '') AS {column}" for column in columns)


NORMALIZE_RATINGS = f"""
SELECT row_number() OVER (ORDER BY line_seq) AS line_no, CAST(user_id AS VARCHAR) AS user_id,
       CAST(item_id AS VARCHAR) AS product_id, {nan_as_null_sql("rating")} AS rating,
       make_timestamp(epoch_seconds * 1000000) AS event_timestamp, 1 AS purchase_flag,
       CAST(user_id AS VARCHAR) || '-session' AS session_id
FROM raw_ratings
"""

READ_FILMS_DELIMITED = f"""
SELECT movie_id, {_empty_as_null_sql("title", "release_date", "video_release_date", "detail_url")},
       [{", ".join(GENRE_COLUMNS)}] AS genre_flags
FROM raw_films
"""

ITEM_RATING_STATS = f"""
WITH stats AS (
    SELECT CAST(item_id AS VARCHAR) AS product_id, count({nan_as_null_sql("rating")}) AS rating_count,
           avg({nan_as_null_sql("rating")}) AS average_rating
    FROM raw_ratings WHERE item_id IS NOT NULL GROUP BY item_id
)
SELECT *, round_even((0.7 * (rating_count / max(rating_count) OVER ()) * 5 + 0.3 * average_rating) * 100, 0) / 100
          AS popularity_score
FROM stats
"""

CONVERT_RATINGS_DATASET = f"""
WITH films AS (SELECT *, [coalesce(flag, 0) FOR flag IN [{", ".join(GENRE_COLUMNS)}]] AS flags FROM raw_films)
SELECT CAST(movie_id AS VARCHAR) AS product_id, title AS name,
       {list(GENRES)}[list_position(flags, list_max(flags))] AS category,
       CAST(4.99 + 0.75 * ((movie_id % 20 + 20) % 20) + 0.25 * CAST(list_sum(flags) AS BIGINT) AS DOUBLE) AS price,
       coalesce(popularity_score, 0.0) AS popularity_score
FROM films LEFT JOIN ({ITEM_RATING_STATS}) AS stats ON stats.product_id = CAST(movie_id AS VARCHAR)
"""

EXPORT_INTERACTIONS_CSV = (
    f"SELECT row_seq, {_empty_as_null_sql(*INTERACTION_COLUMNS)} FROM raw_interactions"
)

EXPORT_PRODUCTS_JSON = "SELECT * FROM raw_products"

INGEST_BATCH = f"""
WITH {RESPONSES},
landed AS (
    SELECT 'ratings' AS source, 'csv' AS file_format, count(*) AS row_count FROM raw_ratings
    UNION ALL SELECT 'api', 'json', count(*) FROM raw_films
    UNION ALL SELECT 'external_api', 'json', count(*) FROM chosen_products
              WHERE polled_at = (SELECT max(polled_at) FROM api_responses) HAVING count(*) > 0
)
SELECT source, ingested_at, strftime(ingested_at, '%Y/%m/%d') AS date_folder, file_format, row_count
FROM landed, (SELECT max(polled_at) AS ingested_at FROM api_responses)
"""

INGEST_FALLBACK = """
WITH landed AS (
    SELECT 'ratings' AS source, 'csv' AS file_format, count(*) AS row_count,
           count(DISTINCT nullif(product_id, '')) AS distinct_products
    FROM raw_interactions
    UNION ALL SELECT 'api', 'json', count(*), count(DISTINCT nullif(product_id, '')) FROM raw_products
)
SELECT source, ingested_at, strftime(ingested_at, '%Y/%m/%d') AS date_folder, file_format, row_count, distinct_products
FROM landed, (SELECT max(received_at) AS ingested_at FROM raw_interactions)
"""

LAND_DATED_PARTITIONS = """
SELECT strftime(received_at, 'ratings/%Y/%m/%d') AS folder, CAST(received_at AS DATE) AS ingest_date,
       count(*) AS row_count, min(row_seq) AS first_seq, max(row_seq) AS last_seq
FROM raw_interactions GROUP BY ALL
"""

READ_LATEST_BATCH = f"""
SELECT row_seq, CAST(received_at AS DATE) AS ingest_date, {INTERACTION_COLUMNS_SQL},
       EXISTS (FROM raw_products WHERE raw_products.product_id = raw_interactions.product_id) AS in_catalog
FROM raw_interactions WHERE ingest_date = (SELECT CAST(max(received_at) AS DATE) FROM raw_interactions)
"""
