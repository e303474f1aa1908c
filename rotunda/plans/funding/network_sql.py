"""DuckDB reference queries over the raw tables for the transfer graph jobs."""

from rotunda.functions.rules_sql import trim
from rotunda.plans.loads.legacy_sql import DONATIONS

_GRAPH = f"""
edges AS MATERIALIZED (
    SELECT from_pk_id AS src, to_pk_id AS dst, sum(amount) AS weight,
           bool_or(upper({trim("from_state")}) NOT IN ('', 'ID')) AS outside
    FROM ({DONATIONS})
    WHERE from_pk_id != to_pk_id AND (donate_type IS NULL OR donate_type NOT IN ('Return', 'Loan')) GROUP BY 1, 2),
nodes AS MATERIALIZED (
    SELECT node, coalesce(received, 0)::DECIMAL(28,2) AS received, coalesce(given, 0)::DECIMAL(28,2) AS given,
           coalesce(outside, false) AS outside, count(*) OVER () AS n
    FROM (SELECT src AS node, sum(weight) AS given, bool_or(outside) AS outside FROM edges GROUP BY 1)
    FULL JOIN (SELECT dst AS node, sum(weight) AS received FROM edges GROUP BY 1) USING (node))"""

NETWORK_RANK = f"""
WITH RECURSIVE {_GRAPH},
ranks AS (
    SELECT 0 AS step, node, given, 1 / n AS score FROM nodes
    UNION ALL
    SELECT (SELECT max(step) + 1 FROM ranks), node, given,
           0.15 / n + 0.85 * (coalesce(passed, 0) + (SELECT coalesce(sum(score), 0) FROM ranks WHERE given = 0) / n)
    FROM nodes LEFT JOIN (
        SELECT dst AS node, sum(score * weight / given) AS passed FROM ranks JOIN edges ON src = node GROUP BY 1
    ) USING (node)
    WHERE (SELECT max(step) FROM ranks) < 20)
SELECT node AS entity_id, score, received, nodes.given FROM ranks JOIN nodes USING (node) WHERE step = 20"""

MONEY_REACH = f"""
WITH RECURSIVE {_GRAPH},
reached(origin_id, entity_id, hops, via_id) USING KEY (origin_id, entity_id) AS (
    (SELECT node, node, 0, node FROM nodes WHERE given > 0 ORDER BY given DESC, node LIMIT 10)
    UNION ALL
    SELECT origin_id, dst, min(hops) + 1, min(src) FROM reached JOIN edges ON src = entity_id
    WHERE NOT EXISTS (FROM recurring.reached seen WHERE seen.origin_id = reached.origin_id AND seen.entity_id = dst)
    GROUP BY 1, 2)
FROM reached WHERE hops > 0"""

OUT_OF_STATE_SHARES = f"""
WITH RECURSIVE {_GRAPH},
mix AS (
    SELECT 0 AS step, node, (received = 0 AND outside)::DOUBLE AS part FROM nodes
    UNION ALL
    SELECT step + 1, dst, sum(part * weight) / sum(weight)
    FROM mix JOIN (SELECT src, dst, weight FROM edges UNION ALL SELECT node, node, 1 FROM nodes WHERE received = 0)
        ON src = node
    WHERE step < 20 GROUP BY 1, 2)
SELECT node AS entity_id, received, max(part) FILTER (step = 1) AS direct_share,
       max(part) FILTER (step = 20) AS traced_share
FROM mix JOIN nodes USING (node) WHERE received > 0 GROUP BY 1, 2"""
