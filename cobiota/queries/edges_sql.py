"""DuckDB SQL equivalents of the queries in :mod:`cobiota.queries.edges`."""

from cobiota.queries.inputs_sql import LISTED_EDGES_CTE, labelled_edges_cte
from cobiota.schema import Rank

_ADJACENCY_CTE = f"""{LISTED_EDGES_CTE},
views AS (
    SELECT network_id, study_id, source AS node, target AS partner, weight FROM listed
    UNION ALL SELECT network_id, study_id, target, source, weight FROM listed WHERE source <> target
)"""

LIST_NETWORKS = "SELECT network_id, study_id FROM networks"

CANONICALIZE_EDGES = """
SELECT network_id, least(source, target) AS source, greatest(source, target) AS target,
       CASE WHEN isfinite(weight) THEN weight END AS weight
FROM edges
"""

SYMMETRIZE_EDGES = (
    f"WITH {_ADJACENCY_CTE} SELECT network_id, node, partner, weight FROM views"
)

TO_SIMPLE_GRAPH = f"WITH {LISTED_EDGES_CTE} SELECT network_id, source, target, max(weight) AS weight FROM listed GROUP BY ALL"

SELECT_NETWORKS = f"""
WITH {LISTED_EDGES_CTE}
SELECT network_id, study_id, source, target, weight FROM listed
WHERE study_id IN (
    SELECT study_id FROM sample_meta WHERE property = 'habitat' AND lower(trim(text_value, ' ')) = 'soil'
)
"""

ANNOTATE_EDGES = f"""
WITH {labelled_edges_cte(Rank.Family)}
SELECT network_id, source, target, weight, a AS source_family, b AS target_family
FROM labelled WHERE a IS NOT NULL AND b IS NOT NULL
"""

NODE_NEIGHBORS = f"""
WITH {_ADJACENCY_CTE}
SELECT network_id, node, partner, p.genus AS partner_genus, weight
FROM views v
JOIN taxonomy n ON n.study_id = v.study_id AND n.taxon = v.node AND n.genus IS NULL
LEFT JOIN taxonomy p ON p.study_id = v.study_id AND p.taxon = v.partner
"""

MATCH_EDGES = """
SELECT feed_id, count(e.source) AS n_matches,
       count(*) FILTER (e.weight = f.weight AND isfinite(e.weight)) AS n_same_weight,
       count(*) FILTER (e.source <> f.source) AS n_reversed
FROM (SELECT DISTINCT * FROM edge_feed) f
LEFT JOIN edges e ON e.network_id = f.network_id
    AND least(e.source, e.target) = least(f.source, f.target)
    AND greatest(e.source, e.target) = greatest(f.source, f.target)
WHERE f.network_id IS NOT NULL AND f.source IS NOT NULL AND f.target IS NOT NULL
GROUP BY feed_id
"""

REMOVE_EDGES = f"""
WITH {LISTED_EDGES_CTE},
weak AS (
    SELECT network_id, least(source, target) AS source, greatest(source, target) AS target FROM edge_feed f
    WHERE weight > -0.1 AND weight < 0.1 AND f.source IS NOT NULL AND f.target IS NOT NULL
)
SELECT network_id, source, target, weight FROM listed ANTI JOIN weak USING (network_id, source, target)
"""
