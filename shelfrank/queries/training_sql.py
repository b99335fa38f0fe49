"""DuckDB SQL queries that reproduce the exact results of :mod:`shelfrank.queries.training`."""

from shelfrank.queries.inputs_sql import EVENTS, SCORE, SEEN, SPLIT

HOLDOUT_SPLIT = f"""
WITH {SPLIT}
SELECT row_seq, user_id, product_id, rating, coalesce(rating >= 4, false) AS is_positive,
       CASE WHEN is_test THEN 'test' ELSE 'train' END AS split_name
FROM split
"""

RATING_MATRIX = f"""
WITH {SPLIT}
SELECT user_id, product_id, count(*) AS rating_count, avg(rating) AS rating, avg(rating) > 0 AS is_seen
FROM train WHERE train.rating IS NOT NULL GROUP BY user_id, product_id
"""

MATRIX_AXES = f"""
WITH {EVENTS},
ids AS (SELECT unnest(['user', 'product']) AS side, unnest([user_id, product_id]) AS entity_id, row_seq FROM events)
SELECT side, entity_id, min(row_seq) AS first_seq,
       row_number() OVER (PARTITION BY side ORDER BY min(row_seq)) - 1 AS axis_index
FROM ids GROUP BY side, entity_id
"""

NMF_LOSS = f"""
WITH {SPLIT}, {SEEN},
scores AS (SELECT user_id, product_id, {SCORE} AS score FROM model_users u, model_products p)
SELECT count(*) AS cell_count, count(cell) AS rated_cells, coalesce(sum(cell * cell), 0) AS total_squares,
       coalesce(sum((coalesce(cell, 0) - score) ** 2), 0) AS loss, coalesce(sum((cell - score) ** 2), 0) AS rated_loss
FROM scores LEFT JOIN seen USING (user_id, product_id)
"""
