"""DuckDB SQL equivalents of the queries in :mod:`shelfrank.queries.feed`."""

from shelfrank.queries.inputs_sql import (
    PRODUCT_COLUMNS_SQL,
    RESPONSES,
    parse_number_sql,
    nan_as_null_sql,
)
from shelfrank.queries.quality_sql import product_metrics_sql


def _validation_cte(table: str, group_by: str) -> str:
    string_casts = "CAST(price AS VARCHAR) AS price, CAST(popularity_score AS VARCHAR) AS popularity_score"
    return f"""
    verdicts AS (SELECT {group_by}, {product_metrics_sql()} FROM (SELECT * REPLACE ({string_casts}) FROM {table}) GROUP BY {group_by})"""


_RECORDS = f"""
records AS (
    SELECT record_seq, file_name, strptime(file_name, 'external_products_%Y%m%dT%H%M%SZ.json') AS polled_at,
           product_id, name, category, {nan_as_null_sql("price")} AS price, {nan_as_null_sql("popularity_score")} AS popularity_score
    FROM feed_snapshots
)"""

_LISTINGS = f"""{_RECORDS},
polls AS (
    SELECT polled_at, row_number() OVER (ORDER BY polled_at) AS poll_no FROM (SELECT DISTINCT polled_at FROM records)
),
listings AS (
    SELECT * FROM records JOIN polls USING (polled_at) WHERE product_id IS NOT NULL
    QUALIFY record_seq = max(record_seq) OVER (PARTITION BY polled_at, product_id)
)"""

CLASSIFY_API_RESPONSES = f"""
WITH {RESPONSES}
SELECT response_id, url, polled_at, attempt, outcome,
       CASE WHEN outcome = 'ok' THEN CAST(len(products) AS INTEGER) END AS product_count,
       CASE WHEN outcome = 'ok' THEN 'land' WHEN attempt < 3 THEN 'retry' ELSE 'give_up' END AS next_step
FROM responses
"""

FLATTEN_API_PRODUCTS = f"WITH {RESPONSES} SELECT * FROM feed_products"

STREAM_SNAPSHOTS = f"WITH {RESPONSES} SELECT * EXCLUDE (attempt) FROM chosen_products"

CURRENT_FEED_CATALOG = (
    f"{STREAM_SNAPSHOTS} QUALIFY polled_at = max(polled_at) OVER (PARTITION BY url)"
)

POLL_LAND_VALIDATE = f"""
WITH {RESPONSES}, {_validation_cte("chosen_products", "url, polled_at, attempt")}
SELECT url, polled_at, attempt, coalesce(row_count, 0) AS row_count,
       CASE WHEN attempt IS NULL THEN 'fetch_failed' WHEN len(issues) > 0 THEN 'invalid' ELSE 'passed' END AS status,
       coalesce(polled_at = max(polled_at) FILTER (attempt IS NOT NULL) OVER (PARTITION BY url), false) AS is_latest
FROM (SELECT DISTINCT url, polled_at FROM api_responses) LEFT JOIN verdicts USING (url, polled_at)
"""

STREAM_VALIDATE = f"""
WITH {_RECORDS}, {_validation_cte("records", "file_name")}
SELECT * REPLACE (coalesce(array_to_string(issues, '; '), '') AS issues), len(issues) = 0 AS passed FROM verdicts
"""

LATEST_SNAPSHOT = (
    f"WITH {_RECORDS} SELECT * FROM records QUALIFY polled_at = max(polled_at) OVER ()"
)

INGEST_MANIFEST = f"""
WITH {_RECORDS}
SELECT strftime(polled_at, 'near_real_time_api/%Y/%m/%d/') || file_name AS file_path, 'external_api' AS source,
       polled_at AS ingested_at, count(*) AS row_count, polled_at = max(polled_at) OVER () AS is_latest
FROM records GROUP BY file_name, polled_at
"""

UPSERT_FEED_CATALOG = f"""
WITH {_RECORDS}, {_validation_cte("records", "file_name")},
candidates AS (
    SELECT record_seq, {PRODUCT_COLUMNS_SQL}, polled_at FROM records JOIN verdicts USING (file_name) WHERE len(issues) = 0
    UNION ALL
    SELECT record_seq, product_id, name, category, {parse_number_sql("price")}, {parse_number_sql("popularity_score")}, NULL
    FROM raw_products WHERE product_id IS NOT NULL
)
SELECT * EXCLUDE (record_seq) FROM candidates
QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY polled_at DESC NULLS LAST, record_seq DESC) = 1
"""

FEED_CHANGES = f"""
WITH {_LISTINGS},
compared AS (
    SELECT coalesce(later.poll_no, earlier.poll_no + 1) AS poll_no,
           coalesce(later.product_id, earlier.product_id) AS product_id,
           CASE WHEN earlier.product_id IS NULL THEN 'added' WHEN later.product_id IS NULL THEN 'removed'
                ELSE 'changed' END AS change_type,
           [CASE WHEN earlier.name IS DISTINCT FROM later.name THEN 'name' END,
            CASE WHEN earlier.category IS DISTINCT FROM later.category THEN 'category' END,
            CASE WHEN earlier.price IS DISTINCT FROM later.price THEN 'price' END,
            CASE WHEN earlier.popularity_score IS DISTINCT FROM later.popularity_score THEN 'popularity_score' END]
           AS differing,
           earlier.price AS old_price, later.price AS new_price
    FROM listings AS earlier
    FULL JOIN listings AS later ON later.product_id = earlier.product_id AND later.poll_no = earlier.poll_no + 1
)
SELECT polled_at, product_id, change_type,
       [field FOR field IN differing IF field IS NOT NULL AND change_type = 'changed'] AS changed_columns,
       old_price, new_price
FROM compared JOIN polls USING (poll_no)
WHERE poll_no > 1 AND (change_type <> 'changed' OR len(changed_columns) > 0)
"""

FEED_PRICE_HISTORY = f"""
WITH {_LISTINGS},
runs AS (
    SELECT *, poll_no - row_number() OVER (PARTITION BY product_id, price ORDER BY poll_no) AS run FROM listings
),
periods AS (
    SELECT product_id, price, min(polled_at) AS valid_from, max(poll_no) + 1 AS poll_no, count(*) AS snapshot_count
    FROM runs GROUP BY product_id, price, run
)
SELECT product_id, valid_from, polled_at AS valid_to, price, snapshot_count FROM periods LEFT JOIN polls USING (poll_no)
"""
