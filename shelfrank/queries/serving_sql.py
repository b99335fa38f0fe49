"""DuckDB SQL equivalents of :mod:`shelfrank.queries.serving`. These score all pairs, so use small datasets."""

from shelfrank.queries.inputs_sql import EVENTS, RANKED, SCORE, SEEN, SPLIT

_TOP_RECOMMENDATIONS = f"{SPLIT}, {RANKED}, lists AS (SELECT user_id, rank_no, product_id, score FROM ranked WHERE rank_no <= 5)"

RECOMMEND_ALL = f"WITH {_TOP_RECOMMENDATIONS} SELECT * FROM lists"

APPROX_RECOMMEND_ALL = RECOMMEND_ALL

RECOMMEND_FOR_USERS = f"""
WITH {SPLIT}, {RANKED},
requests AS (
    SELECT DISTINCT request_id, user_id, coalesce(k, 5) AS wanted,
           CASE WHEN user_id NOT IN (SELECT user_id FROM model_users) THEN 'user_not_found'
                WHEN k < 0 THEN 'invalid_k' ELSE 'ok' END AS status
    FROM recommend_requests
)
SELECT request_id, requests.user_id, status, CASE WHEN status = 'ok' THEN wanted END AS k,
       coalesce(list(product_id ORDER BY rank_no) FILTER (rank_no <= wanted), []) AS recommendations,
       CASE WHEN status = 'user_not_found' THEN 'User not present in training matrix' END AS message
FROM requests LEFT JOIN ranked USING (user_id) GROUP BY request_id, requests.user_id, status, wanted
"""

SAMPLE_RECOMMENDATIONS = f"""
WITH {_TOP_RECOMMENDATIONS},
first_users AS (
    SELECT user_id, CAST(row_number() OVER (ORDER BY min(row_seq)) AS INTEGER) AS user_no
    FROM events JOIN model_users USING (user_id) GROUP BY user_id QUALIFY user_no <= 5
)
SELECT user_id, user_no, coalesce(string_agg(product_id, ', ' ORDER BY rank_no), '') AS recommendations
FROM first_users LEFT JOIN lists USING (user_id) GROUP BY ALL
"""

SCORE_ALL_PAIRS = f"""
WITH {SPLIT}, {RANKED}
SELECT user_id, count(score) AS candidate_count, (SELECT count(*) FROM model_products) - count(score) AS excluded_count,
       avg(score) AS mean_score, max(score) AS max_score
FROM model_users LEFT JOIN ranked USING (user_id) GROUP BY user_id
"""

SCORE_HOLDOUT_PAIRS = f"""
WITH {SPLIT}
SELECT user_id, product_id, rating, {SCORE} AS score
FROM test JOIN model_users u USING (user_id) JOIN model_products p USING (product_id)
"""

RANKING_METRICS_PER_USER = f"""
WITH {_TOP_RECOMMENDATIONS}
SELECT user_id, product_id, rank_no AS hit_rank, CAST(rank_no IS NOT NULL AS DOUBLE) / 5 AS precision_at_5,
       CAST(rank_no IS NOT NULL AS DOUBLE) AS recall_at_5, coalesce(1 / log2(rank_no + 1), 0) AS ndcg_at_5
FROM test LEFT JOIN lists USING (user_id, product_id)
"""

EVALUATE_STORED_MODEL = f"""
WITH {EVENTS}
SELECT (SELECT count(*) FROM events) - count(*) AS training_rows, count(*) AS test_rows, count(score) AS scored_rows,
       sqrt(avg((rating - score) ** 2)) AS rmse, coalesce(avg(precision_at_5), 0) AS precision_at_5,
       coalesce(avg(recall_at_5), 0) AS recall_at_5, coalesce(avg(ndcg_at_5), 0) AS ndcg_at_5
FROM ({RANKING_METRICS_PER_USER}) LEFT JOIN ({SCORE_HOLDOUT_PAIRS}) USING (user_id)
"""

TEMPORAL_HOLDOUT_METRICS = f"""
WITH {EVENTS},
dated AS (
    SELECT *, received_at >= (SELECT max(received_at) - INTERVAL 168 HOUR FROM raw_interactions) AS is_recent
    FROM events
),
train AS (SELECT * FROM dated WHERE NOT is_recent), {RANKED},
relevant AS (SELECT user_id, product_id, count(*) AS likes FROM dated WHERE is_recent AND rating >= 4 GROUP BY ALL),
lengths(k) AS (VALUES (1), (5), (10), (20)),
users AS (
    SELECT k, user_id, CAST(sum(likes) AS BIGINT) AS m, count(*) FILTER (rank_no <= k) AS hits,
           coalesce(sum(1 / log2(rank_no + 1)) FILTER (rank_no <= k), 0) AS gain
    FROM lengths, relevant LEFT JOIN ranked USING (user_id, product_id) GROUP BY ALL
)
SELECT k, count(user_id) AS user_count, coalesce(avg(hits / k), 0) AS precision_at_k,
       coalesce(avg(hits / m), 0) AS recall_at_k,
       coalesce(avg(gain / list_sum([1 / log2(place + 1) FOR place IN generate_series(1, least(m, k))])), 0)
       AS ndcg_at_k
FROM lengths LEFT JOIN users USING (k) GROUP BY k
"""

RECOMMENDATION_EXPOSURE = f"""
WITH {_TOP_RECOMMENDATIONS}
SELECT product_id, count(rank_no) AS list_count, count(*) FILTER (rank_no = 1) AS first_count,
       count(test.row_seq) AS hit_count,
       (SELECT count(*) FROM train WHERE train.product_id = model_products.product_id) AS item_popularity
FROM model_products LEFT JOIN lists USING (product_id) LEFT JOIN test USING (user_id, product_id)
GROUP BY model_products.product_id
"""

POPULARITY_BASELINE = f"""
WITH {SPLIT}, {SEEN},
popularity AS (SELECT product_id, count(*) FILTER (NOT is_test) AS item_popularity FROM split GROUP BY ALL),
candidates AS (SELECT * FROM (SELECT DISTINCT user_id FROM events), popularity)
SELECT user_id,
       CAST(row_number() OVER (PARTITION BY user_id ORDER BY item_popularity DESC, product_id) AS INTEGER) AS rank_no,
       product_id, item_popularity, test.row_seq IS NOT NULL AS is_hit
FROM candidates ANTI JOIN seen USING (user_id, product_id) LEFT JOIN test USING (user_id, product_id)
QUALIFY rank_no <= 5
"""

SIMILAR_PRODUCTS = """
WITH distances AS (
    SELECT a.product_id, b.product_id AS similar_id,
           (a.factors[1] - b.factors[1]) ** 2 + (a.factors[2] - b.factors[2]) ** 2 + (a.factors[3] - b.factors[3]) ** 2
           AS squared_distance
    FROM model_products a JOIN model_products b ON a.product_id <> b.product_id
)
SELECT product_id,
       CAST(row_number() OVER (PARTITION BY product_id ORDER BY squared_distance, similar_id) AS INTEGER) AS rank_no,
       similar_id, squared_distance
FROM distances QUALIFY rank_no <= 5
"""

MODEL_TABLES = f"""
WITH {SPLIT}, {SEEN},
known AS (SELECT * FROM seen SEMI JOIN model_users USING (user_id) SEMI JOIN model_products USING (product_id))
SELECT 'user' AS side, user_id AS entity_id, factors, count(cell) AS seen_count
FROM model_users LEFT JOIN known USING (user_id) GROUP BY ALL
UNION ALL
SELECT 'product', product_id, factors, count(cell) FROM model_products LEFT JOIN known USING (product_id) GROUP BY ALL
"""
