"""DuckDB SQL equivalents of the queries in :mod:`shelfrank.queries.preparation`."""

from itertools import product

from shelfrank.queries.inputs_sql import EVENTS, FEATURES, JOINED, parse_timestamp_sql


def _scaling_stats_sql(column: str) -> str:
    return f"""
    SELECT '{column}' AS column_name, count({column}) AS value_count, count(*) - count({column}) AS filled_count,
           median({column}) AS median_value, avg(filled) AS mean_value, stddev_pop(filled) AS std_value
    FROM (SELECT {column}, coalesce({column}, (SELECT median({column}) FROM joined)) AS filled FROM joined)
    """


def _correlation_sql(col_a: str, col_b: str) -> str:
    return f"""
    SELECT '{col_a}' AS column_a, '{col_b}' AS column_b, count(*) AS pair_count,
           CASE WHEN min({col_a}) < max({col_a}) AND min({col_b}) < max({col_b}) THEN corr({col_a}, {col_b}) END
           AS correlation
    FROM prepared WHERE {col_a} IS NOT NULL AND {col_b} IS NOT NULL
    """


_COLUMN_PAIRS = product(
    ("rating", "price_scaled", "popularity_scaled", "category_code"), repeat=2
)

PREPARE_INTERACTIONS = f"""
WITH {FEATURES}
SELECT row_seq, record_seq, user_id, product_id, rating, {parse_timestamp_sql("event_timestamp")} AS event_timestamp,
       purchase_flag, session_id, name, category, price, popularity_score,
       category_code, price_scaled, popularity_scaled
FROM prepared
"""

SCALING_PARAMETERS = f"WITH {JOINED} {_scaling_stats_sql('price')} UNION ALL {_scaling_stats_sql('popularity_score')}"

CATEGORY_DICTIONARY = f"""
WITH {JOINED}
SELECT category, CAST(row_number() OVER (ORDER BY category) - 1 AS INTEGER) AS category_code, count(*) AS row_count
FROM joined GROUP BY category
"""

RATING_HISTOGRAM = f"""
WITH {JOINED}
SELECT bin_low, bin_low + 1 AS bin_high, count(rating) AS row_count
FROM (VALUES (1), (2), (3), (4)) AS bins(bin_low)
LEFT JOIN joined ON rating BETWEEN 1 AND 5 AND least(floor(rating), 4) = bin_low
GROUP BY bin_low
"""

CORRELATION_MATRIX = f"WITH {FEATURES} " + " UNION ALL ".join(
    _correlation_sql(*pair) for pair in _COLUMN_PAIRS
)

TOP_ITEMS = f"""
WITH {JOINED}
SELECT product_id, CAST(row_number() OVER (ORDER BY count(*) DESC, product_id) AS INTEGER) AS rank_no,
       count(*) AS interaction_count
FROM joined GROUP BY product_id QUALIFY rank_no <= 20
"""

INTERACTION_CROSSTAB = f"""
WITH {JOINED} SELECT user_id, product_id, count(*) AS interaction_count FROM joined GROUP BY ALL
"""

SPARSITY = f"""
WITH {EVENTS}
SELECT count(DISTINCT user_id) AS user_count, count(DISTINCT product_id) AS product_count,
       count(DISTINCT (user_id, product_id)) AS pair_count,
       1 - pair_count / nullif(user_count * product_count, 0) AS sparsity
FROM events
"""
