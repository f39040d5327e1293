"""DuckDB SQL implementation of the bias-adjusted ratings."""

from refinery.plans.cleaning_sql import REVIEW_CLEAN

RATING_BIAS_ADJUSTED = f"""
WITH RECURSIVE ratings AS MATERIALIZED (
    SELECT user_id, business_id, avg(stars) AS rating, avg(avg(stars)) OVER () AS mean
    FROM ({REVIEW_CLEAN}) WHERE stars BETWEEN 1 AND 5 AND user_id <> '' AND business_id <> ''
    GROUP BY user_id, business_id
), biases AS (
    SELECT 1 AS iteration, business_id, sum(rating - mean) / (count(*) + 5) AS bias FROM ratings GROUP BY business_id
    UNION ALL
    SELECT iteration + 1, business_id, sum(rating - mean - user_bias) / (count(*) + 5)
    FROM ratings JOIN (
        SELECT iteration, user_id, sum(rating - mean - bias) / (count(*) + 5) AS user_bias
        FROM ratings JOIN biases USING (business_id) WHERE iteration < 10 GROUP BY iteration, user_id
    ) USING (user_id)
    GROUP BY iteration, business_id
)
SELECT business_id, count(*) AS num_raters, avg(rating) AS avg_stars, any_value(mean + bias) AS adjusted_stars
FROM ratings JOIN biases USING (business_id) WHERE iteration = 10 GROUP BY business_id"""
