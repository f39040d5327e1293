"""DuckDB SQL reference queries for the friendship graph jobs."""

from refinery.plans.cleaning_sql import strip_non_alphanumeric_sql

FRIEND_LINKS = f"""
WITH listings AS (
    SELECT DISTINCT {strip_non_alphanumeric_sql("user_id")} AS a, {strip_non_alphanumeric_sql("unnest(string_split(friends, ','))")} AS b FROM user_raw
)
SELECT least(a, b) AS user_a, greatest(a, b) AS user_b, count(*) = 2 AS mutual
FROM listings WHERE a NOT IN ('', 'None') AND b NOT IN ('', 'None') AND a <> b GROUP BY 1, 2"""

_EDGES = f"SELECT unnest([user_a, user_b]) AS user_id, unnest([user_b, user_a]) AS friend FROM ({FRIEND_LINKS})"

FRIEND_COMPONENTS = f"""
WITH RECURSIVE edges AS MATERIALIZED ({_EDGES}), users AS (
    SELECT user_id FROM edges UNION SELECT {strip_non_alphanumeric_sql("user_id")} AS id FROM user_raw WHERE id NOT IN ('', 'None')
), labels (user_id, component_id) USING KEY (user_id) AS (
    SELECT user_id, user_id FROM users
    UNION ALL
    SELECT friend, min(told.component_id)
    FROM labels told JOIN edges USING (user_id) JOIN recurring.labels known ON known.user_id = friend
    WHERE told.component_id < known.component_id GROUP BY friend
)
SELECT *, count(*) OVER (PARTITION BY component_id) AS component_size FROM labels"""

FRIEND_INFLUENCE = f"""
WITH RECURSIVE edges AS MATERIALIZED ({_EDGES}), ranks AS (
    SELECT 0 AS iteration, user_id, count(*) AS num_friends, 1::DOUBLE AS influence FROM edges GROUP BY user_id
    UNION ALL
    SELECT iteration + 1, friend, count(*), 0.15 + 0.85 * sum(influence / num_friends)
    FROM ranks JOIN edges USING (user_id) WHERE iteration < 20 GROUP BY iteration, friend
)
SELECT user_id, num_friends, influence FROM ranks WHERE iteration = 20"""
