"""DuckDB SQL queries that reproduce the final results of :mod:`shelfrank.queries.streams`."""

from shelfrank.queries.inputs_sql import (
    EVENTS,
    INTERACTION_COLUMNS_SQL,
    JOINED,
    RANKED,
    SCORE,
    parse_timestamp_sql,
)

STREAM_DEDUPLICATE = f"SELECT DISTINCT {INTERACTION_COLUMNS_SQL} FROM raw_interactions"

STREAM_ITEM_FEATURES = f"""
WITH {EVENTS}
SELECT product_id, count(*) AS item_popularity, avg(rating) AS item_avg_rating, max(row_seq) AS last_seq
FROM events GROUP BY ALL
"""

STREAM_DAILY_ACTIVITY = f"""
WITH {JOINED}, dated AS (SELECT *, CAST({parse_timestamp_sql("event_timestamp")} AS DATE) AS event_date FROM joined)
SELECT event_date, category, count(*) AS interaction_count, count(*) FILTER (purchase_flag = '1') AS purchase_count,
       count(*) FILTER (CAST(received_at AS DATE) > event_date) AS late_count, avg(rating) AS avg_rating
FROM dated WHERE event_date IS NOT NULL GROUP BY ALL
"""

STREAM_MODEL_ERROR = f"""
WITH {EVENTS}
SELECT CAST(received_at AS DATE) AS ingest_date, count(*) AS event_count,
       count(*) - count(u.factors) AS unknown_user_count, count(*) - count(p.factors) AS unknown_product_count,
       count(rating - {SCORE}) AS scored_count, sqrt(avg((rating - {SCORE}) ** 2)) AS rmse
FROM events LEFT JOIN model_users u USING (user_id) LEFT JOIN model_products p USING (product_id) GROUP BY 1
"""

STREAM_RECOMMEND_REQUESTS = f"""
WITH {EVENTS}, train AS (SELECT * FROM events), {RANKED}
SELECT DISTINCT request_id, rank_no, user_id, product_id, score
FROM recommend_requests JOIN ranked USING (user_id) WHERE rank_no <= coalesce(k, 5)
"""
