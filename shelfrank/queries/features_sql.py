"""DuckDB SQL equivalents of the queries in :mod:`shelfrank.queries.features`."""

from shelfrank.queries.inputs_sql import (
    CURRENT_VERSION,
    EVENTS,
    FEATURES,
    JOINED,
    features_as_of,
)
from shelfrank.store.feature_store import FEATURE_DEFINITIONS

_SAVED_VERSIONS = "SELECT version_label AS version, max_by(saved_at, save_seq) AS cutoff FROM feature_saves GROUP BY 1"
_DEFINITIONS = ", ".join(
    str((name, feature_no, *definition))
    for feature_no, (name, definition) in enumerate(
        FEATURE_DEFINITIONS.items(), start=1
    )
)

USER_FEATURES = f"""
WITH {JOINED}
SELECT user_id, count(*) AS user_activity_frequency, avg(rating) AS user_avg_rating FROM joined GROUP BY ALL
"""

ITEM_FEATURES = f"""
WITH {JOINED}
SELECT product_id, avg(rating) AS item_avg_rating, count(*) AS item_popularity FROM joined GROUP BY ALL
"""

INTERACTION_FEATURES = f"""
WITH {FEATURES} SELECT user_id, product_id, rating, price_scaled, popularity_scaled, category_code FROM prepared
"""

ENGINEER_FEATURES = f"WITH {FEATURES} SELECT * EXCLUDE (version) FROM features"

POINT_IN_TIME_FEATURES = f"""
WITH {EVENTS}
SELECT row_seq, user_id, product_id, rating,
       count(*) OVER by_user AS user_activity_frequency, avg(rating) OVER by_user AS user_avg_rating,
       avg(rating) OVER by_item AS item_avg_rating, count(*) OVER by_item AS item_popularity
FROM events
WINDOW by_user AS (PARTITION BY user_id ORDER BY row_seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
       by_item AS (PARTITION BY product_id ORDER BY row_seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
"""

PUBLISH_FEATURE_TABLES = f"""
WITH {JOINED}
SELECT 'user_features' AS table_name, count(DISTINCT user_id) AS row_count, row_count AS key_count FROM joined
UNION ALL SELECT 'item_features', count(DISTINCT product_id), count(DISTINCT product_id) FROM joined
UNION ALL SELECT 'interaction_features', count(*), count(DISTINCT (user_id, product_id)) FROM joined
"""

REFRESH_USER_FEATURES = f"""
WITH {EVENTS}
SELECT user_id, count(*) AS user_activity_frequency, avg(rating) AS user_avg_rating,
       max(received_at) AS last_received_at
FROM events GROUP BY ALL
"""

REGISTER_FEATURES = f"""
WITH {JOINED}
SELECT strftime(max(received_at), 'v%Y%m%d%H%M%S') AS version_label, max(received_at) AS saved_at,
       [version_label] AS available_versions, (SELECT count(*) FROM joined) AS row_count,
       {list(FEATURE_DEFINITIONS)} AS feature_columns
FROM raw_interactions
"""

LIST_FEATURE_VERSIONS = f"""
WITH {JOINED},
labels AS (
    SELECT version_label, min(save_seq) AS first_save, max(save_seq) AS last_save, count(*) AS save_count,
           max_by(saved_at, save_seq) AS saved_at
    FROM feature_saves GROUP BY ALL
)
SELECT version_label, CAST(row_number() OVER (ORDER BY first_save) AS INTEGER) AS version_no, save_count, saved_at,
       (SELECT count(*) FROM joined WHERE received_at <= saved_at) AS row_count,
       last_save = max(last_save) OVER () AS is_latest
FROM labels
"""

READ_FEATURE_VERSION = f"""
WITH {features_as_of(_SAVED_VERSIONS)}
SELECT row_seq, record_seq, version AS version_label, * EXCLUDE (version, row_seq, record_seq)
FROM features WHERE version = (SELECT min_by(version_label, save_seq) FROM feature_saves)
"""

FEATURE_CATALOG = f"""
SELECT DISTINCT version_label, definitions.*
FROM feature_saves, (VALUES {_DEFINITIONS}) AS definitions(feature_name, feature_no, source, transformation)
"""

FEATURE_VERSION_DIFF = f"""
WITH {JOINED},
saves AS (SELECT list(saved_at ORDER BY save_seq DESC) AS times FROM feature_saves),
covered AS (
    SELECT unnest(['user', 'product']) AS side, unnest([user_id, product_id]) AS entity_id, rating,
           received_at <= times[2] AS in_old, received_at <= times[1] AS in_new
    FROM joined, saves
),
compared AS (
    SELECT side, entity_id, count(*) FILTER (in_old) AS old_count, count(*) FILTER (in_new) AS new_count,
           avg(rating) FILTER (in_old) AS old_avg_rating, avg(rating) FILTER (in_new) AS new_avg_rating
    FROM covered GROUP BY ALL
)
SELECT side, entity_id,
       CASE WHEN old_count = 0 THEN 'added' WHEN new_count = 0 THEN 'removed' ELSE 'changed' END AS change_type,
       old_count, new_count, old_avg_rating, new_avg_rating
FROM compared WHERE old_count <> new_count
"""

LOOKUP_FEATURES = f"""
WITH {features_as_of(f"{_SAVED_VERSIONS} UNION ALL {CURRENT_VERSION}")},
firsts AS (
    SELECT * FROM features
    QUALIFY row_number() OVER (PARTITION BY version, user_id, product_id ORDER BY row_seq, record_seq) = 1
),
requests AS (SELECT DISTINCT *, coalesce(nullif(version_label, ''), 'latest') AS version FROM feature_requests)
SELECT request_id, user_id, product_id, version_label,
       CASE WHEN version NOT IN (SELECT version FROM versions) THEN 'unknown_version'
            WHEN row_seq IS NULL THEN 'not_found' ELSE 'ok' END AS status,
       rating, price_scaled, popularity_scaled, category_code,
       user_activity_frequency, user_avg_rating, item_avg_rating, item_popularity
FROM requests LEFT JOIN firsts USING (version, user_id, product_id)
"""
