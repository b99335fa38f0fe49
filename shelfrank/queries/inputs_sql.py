"""Shared DuckDB SQL fragments. Constants named after tables define common table expressions (CTEs)."""

from shelfrank.schemas import INTERACTION_COLUMNS, PRODUCT_COLUMNS

INTERACTION_COLUMNS_SQL = ", ".join(INTERACTION_COLUMNS)
PRODUCT_COLUMNS_SQL = ", ".join(PRODUCT_COLUMNS)


def parse_number_sql(expr: str) -> str:
    """Build SQL that parses a string expression as a finite number, yielding null if invalid."""
    pattern = "[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?"
    parsed = f"TRY_CAST({expr} AS DOUBLE)"
    return f"(CASE WHEN regexp_full_match({expr}, ' *{pattern} *') AND isfinite({parsed}) THEN {parsed} END)"


def parse_timestamp_sql(expr: str) -> str:
    """Build SQL that parses a string expression as a timestamp, yielding null unless the format matches exactly."""
    parsed = f"try_strptime({expr}, '%Y-%m-%d %H:%M:%S')"
    return f"(CASE WHEN CAST({parsed} AS VARCHAR) = {expr} AND isfinite({parsed}) THEN {parsed} END)"


def nan_as_null_sql(expr: str) -> str:
    """Build SQL that replaces NaN with null in a numeric expression."""
    # Parquet statistics exclude NaN, so DuckDB can wrongly infer that isnan() is never true.
    return f"(CASE WHEN CAST({expr} AS VARCHAR) NOT LIKE '%nan' THEN {expr} END)"


def null_count_sql(columns: str) -> str:
    """Build SQL that counts the nulls in each row across the comma-separated columns."""
    return " + ".join(
        f"CAST({column} IS NULL AS INTEGER)" for column in columns.split(", ")
    )


EVENTS = f"""
events AS (
    SELECT * REPLACE ({parse_number_sql("rating")} AS rating) FROM raw_interactions AS raw
    WHERE user_id IS NOT NULL AND product_id IS NOT NULL AND raw.rating IS NOT NULL
)"""

JOINED = f"""{EVENTS},
joined AS (
    SELECT events.*, coalesce(record_seq, -1) AS record_seq, name, coalesce(category, 'Unknown') AS category,
           {parse_number_sql("price")} AS price, {parse_number_sql("popularity_score")} AS popularity_score
    FROM events LEFT JOIN raw_products USING (product_id)
)"""


def features_as_of(versions_sql: str) -> str:
    """Build the ``prepared`` and ``features`` CTEs for each ``version`` and ``cutoff`` time in ``versions_sql``."""

    def standardize_sql(column: str) -> str:
        return f"""CASE WHEN min({column}) OVER whole = max({column}) OVER whole THEN 0.0
                   ELSE ({column} - avg({column}) OVER whole) / stddev_pop({column}) OVER whole END"""

    return f"""{JOINED},
versions AS ({versions_sql}),
filled AS (
    SELECT * REPLACE (coalesce(price, median(price) OVER whole) AS price,
                      coalesce(popularity_score, median(popularity_score) OVER whole) AS popularity_score)
    FROM joined JOIN versions ON received_at <= cutoff
    WINDOW whole AS (PARTITION BY version)
),
prepared AS (
    SELECT *, CAST(dense_rank() OVER (PARTITION BY version ORDER BY category) - 1 AS INTEGER) AS category_code,
           {standardize_sql("price")} AS price_scaled, {standardize_sql("popularity_score")} AS popularity_scaled
    FROM filled WINDOW whole AS (PARTITION BY version)
),
features AS (
    SELECT version, row_seq, record_seq, user_id, product_id, rating, price_scaled, popularity_scaled, category_code,
           count(*) OVER by_user AS user_activity_frequency, avg(rating) OVER by_user AS user_avg_rating,
           avg(rating) OVER by_item AS item_avg_rating, count(*) OVER by_item AS item_popularity
    FROM prepared
    WINDOW by_user AS (PARTITION BY version, user_id), by_item AS (PARTITION BY version, product_id)
)"""


CURRENT_VERSION = "SELECT 'latest' AS version, TIMESTAMP 'infinity' AS cutoff"
FEATURES = features_as_of(CURRENT_VERSION)

SPLIT = f"""{EVENTS},
split AS (
    SELECT *, coalesce(row_seq = max(row_seq) FILTER (rating >= 4) OVER (PARTITION BY user_id), false) AS is_test
    FROM events
),
train AS (SELECT * FROM split WHERE NOT is_test),
test AS (SELECT * FROM split WHERE is_test)"""

# Requires a table or CTE named train.
SEEN = """
seen AS (SELECT user_id, product_id, avg(rating) AS cell FROM train GROUP BY ALL HAVING avg(rating) > 0)"""

SCORE = "(u.factors[1] * p.factors[1] + u.factors[2] * p.factors[2] + u.factors[3] * p.factors[3])"

# Score and rank every unseen product for each user. The top-k search must match this brute-force reference.
RANKED = f"""{SEEN},
ranked AS (
    SELECT user_id, product_id, {SCORE} AS score,
           CAST(row_number() OVER (PARTITION BY user_id ORDER BY score DESC, product_id) AS INTEGER) AS rank_no
    FROM model_users u, model_products p
    WHERE NOT EXISTS (FROM seen WHERE seen.user_id = u.user_id AND seen.product_id = p.product_id)
)"""

RESPONSES = f"""
parsed AS (
    SELECT *, CASE WHEN json_valid(body) THEN json_extract(body, '$.products[*]') END AS products FROM api_responses
),
responses AS (
    SELECT *, CASE
        WHEN http_status IS NULL THEN 'timeout'
        WHEN http_status NOT BETWEEN 200 AND 299 THEN 'http_error'
        WHEN NOT coalesce(json_valid(body), false) THEN 'bad_json'
        WHEN coalesce(len(products), 0) = 0 THEN 'no_products'
        WHEN NOT list_bool_and([list_has_all(json_keys(product), ['id', 'title', 'category', 'price', 'rating'])
                                FOR product IN products]) THEN 'missing_field'
        ELSE 'ok' END AS outcome
    FROM parsed
),
elements AS (
    SELECT url, polled_at, attempt, generate_subscripts(products, 1) AS position, unnest(products) AS product
    FROM responses WHERE outcome = 'ok'
),
feed_products AS (
    SELECT url, polled_at, attempt, CAST(position AS INTEGER) AS record_no, 'api-' || (product ->> 'id') AS product_id,
           product ->> 'title' AS name, product ->> 'category' AS category,
           {parse_number_sql("(product ->> 'price')")} AS price, {parse_number_sql("(product ->> 'rating')")} AS popularity_score
    FROM elements
),
chosen_products AS (SELECT * FROM feed_products QUALIFY attempt = min(attempt) OVER (PARTITION BY url, polled_at))"""
