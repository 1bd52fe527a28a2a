"""DuckDB reference queries that compute exact results for :mod:`cobiota.queries.sets`."""

from cobiota.queries.edges_sql import TO_SIMPLE_GRAPH
from cobiota.queries.inputs_sql import (
    HABITATS_CTE,
    LISTED_EDGES_CTE,
    labelled_edges_cte,
)
from cobiota.schema import Rank

_NETWORKS_AGG = "list(network_id ORDER BY network_id) AS networks"
_WEIGHTS_AGG = "list(weight ORDER BY network_id, weight NULLS FIRST) AS weights"
_STUDY_SIZES = "(SELECT study_id, count(*) AS n FROM networks GROUP BY study_id)"

_SHARED_PAIRS_CTE = f"""{LISTED_EDGES_CTE},
pairs AS (SELECT DISTINCT network_id, source, target FROM listed),
sizes AS (
    SELECT network_id, study_id, count(source) AS size FROM networks LEFT JOIN pairs USING (network_id) GROUP BY ALL
),
shared AS (
    SELECT a.network_id AS network_a, b.network_id AS network_b, count(*) AS n
    FROM pairs a JOIN pairs b USING (source, target) WHERE a.network_id < b.network_id GROUP BY ALL
)"""

EDGE_SUPPORT = f"WITH {LISTED_EDGES_CTE} SELECT source, target, sign, count(*) AS support FROM listed GROUP BY ALL"

INTERSECTION_SIGNED = f"""
WITH {LISTED_EDGES_CTE}
SELECT source, target, sign, count(*) AS support, {_NETWORKS_AGG} FROM listed GROUP BY ALL HAVING count(*) >= 2
"""

NETWORK_UNION = f"""
WITH {LISTED_EDGES_CTE}
SELECT study_id, source, target, count(*) AS support, {_NETWORKS_AGG}, {_WEIGHTS_AGG}
FROM listed WHERE study_id IS NOT NULL GROUP BY ALL
"""

INTERSECTION_UNSIGNED = f"{NETWORK_UNION} HAVING count(*) >= 2"

INTERSECTION_FRACTION = f"""
WITH {LISTED_EDGES_CTE}
SELECT study_id, source, target, sign, count(*) AS support, n // 2 AS threshold
FROM listed JOIN {_STUDY_SIZES} USING (study_id)
GROUP BY study_id, source, target, sign, n HAVING count(*) >= n // 2
"""

DIFFERENCE_SIGNED = f"""
WITH {LISTED_EDGES_CTE}
SELECT study_id, source, target, sign, network_id FROM listed WHERE study_id IS NOT NULL
QUALIFY count(*) OVER (PARTITION BY study_id, source, target, sign) = 1
"""

DIFFERENCE_UNSIGNED = f"""
WITH {LISTED_EDGES_CTE}
SELECT source, target, network_id, weight FROM listed QUALIFY count(*) OVER (PARTITION BY source, target) = 1
"""

EXTRACT_INTERSECTION = f"""
WITH {LISTED_EDGES_CTE},
kept AS (
    SELECT study_id, source, target, sign, {_NETWORKS_AGG} FROM listed JOIN {_STUDY_SIZES} USING (study_id)
    GROUP BY study_id, source, target, sign, n HAVING count(*) >= n
)
SELECT * FROM kept QUALIFY row_number() OVER (PARTITION BY study_id, source, target ORDER BY sign DESC NULLS LAST) = 1
"""

EXTRACT_SETS = f"""
SELECT pairs.*, n // 2 AS threshold FROM ({NETWORK_UNION}) pairs JOIN {_STUDY_SIZES} USING (study_id)
WHERE support >= threshold
"""

EXTRACT_DIFFERENCE = f"""
WITH {LISTED_EDGES_CTE},
kept AS (
    SELECT source, target, sign, network_id FROM listed QUALIFY count(*) OVER (PARTITION BY source, target, sign) = 1
)
SELECT * FROM kept QUALIFY row_number() OVER (PARTITION BY source, target ORDER BY sign DESC NULLS LAST) = 1
"""

EXTRACT_UNION = f"""
WITH {LISTED_EDGES_CTE} SELECT source, target, count(*) AS support, {_NETWORKS_AGG}, {_WEIGHTS_AGG} FROM listed GROUP BY ALL
"""

EXPORT_NETWORKS = TO_SIMPLE_GRAPH

SUPPORT_SPECTRUM = f"""
WITH {LISTED_EDGES_CTE},
supports AS (SELECT study_id, count(*) AS support FROM listed GROUP BY study_id, source, target, sign)
SELECT study_id, level AS support, count(*) FILTER (s.support = level) AS n_exactly,
       count(*) FILTER (s.support >= level) AS n_at_least, n_at_least / count(*) AS share
FROM supports s JOIN (SELECT DISTINCT study_id, support AS level FROM supports) USING (study_id)
GROUP BY study_id, level
"""

SIGN_CONFLICTS = f"""
WITH {LISTED_EDGES_CTE}
SELECT source, target,
       count(DISTINCT network_id) FILTER (sign = 1) AS n_positive,
       count(DISTINCT network_id) FILTER (sign = -1) AS n_negative,
       n_positive + n_negative - count(DISTINCT network_id) AS n_both,
       count(DISTINCT study_id) AS n_studies, min(weight) AS min_weight, max(weight) AS max_weight
FROM listed WHERE sign <> 0 GROUP BY source, target HAVING count(DISTINCT sign) = 2
"""

NETWORK_OVERLAP = f"""
WITH {_SHARED_PAIRS_CTE}
SELECT a.study_id, a.network_id AS network_a, b.network_id AS network_b, coalesce(n, 0) AS n_shared,
       a.size - n_shared AS n_only_a, b.size - n_shared AS n_only_b,
       n_shared / nullif(a.size + b.size - n_shared, 0) AS jaccard
FROM sizes a
JOIN sizes b ON a.study_id = b.study_id AND a.network_id < b.network_id
LEFT JOIN shared s ON s.network_a = a.network_id AND s.network_b = b.network_id
"""

EXACT_SIMILAR_NETWORKS = f"""
WITH {_SHARED_PAIRS_CTE}
SELECT network_a, network_b, n AS n_shared, n / (a.size + b.size - n) AS jaccard
FROM shared JOIN sizes a ON a.network_id = network_a JOIN sizes b ON b.network_id = network_b
WHERE jaccard >= 0.8
"""

HABITAT_SPECIFIC_LINKS = f"""
WITH {LISTED_EDGES_CTE}, {HABITATS_CTE},
study_habitats AS (
    SELECT study_id, habitat FROM habitats GROUP BY study_id, habitat
    QUALIFY row_number() OVER (PARTITION BY study_id ORDER BY count(*) DESC, habitat) = 1
)
SELECT source, target, any_value(habitat) AS habitat, count(DISTINCT study_id) AS n_studies
FROM listed JOIN study_habitats h USING (study_id) WHERE source <> target
GROUP BY source, target HAVING count(DISTINCT h.habitat) = 1 AND n_studies >= 2
"""

GENUS_CONSENSUS = f"""
WITH {labelled_edges_cte(Rank.Genus)}
SELECT least(a, b) AS genus_a, greatest(a, b) AS genus_b, sign, count(DISTINCT study_id) AS n_studies,
       count(DISTINCT network_id) AS n_networks, count(*) AS n_edges
FROM labelled WHERE a IS NOT NULL AND b IS NOT NULL GROUP BY ALL HAVING n_studies >= 2
"""

FREQUENT_FAMILY_LINKS = f"""
WITH {labelled_edges_cte(Rank.Family)}
SELECT least(a, b) AS family_a, greatest(a, b) AS family_b, count(*) AS n_edges,
       (sum(count(*)) OVER ())::BIGINT AS n_total
FROM labelled WHERE a IS NOT NULL AND b IS NOT NULL GROUP BY family_a, family_b QUALIFY n_edges * 1000 >= n_total
"""

EXACT_UNION_SIZE = f"""
WITH {LISTED_EDGES_CTE},
ends AS (SELECT study_id, source, target, unnest([source, target]) AS node FROM listed)
SELECT if(grouping(study_id) = 1, 'all', 'study') AS scope, study_id, count(*) // 2 AS n_rows,
       count(DISTINCT (source, target)) AS n_pairs, count(DISTINCT node) AS n_nodes
FROM ends GROUP BY ROLLUP (study_id) HAVING study_id IS NOT NULL OR grouping(study_id) = 1
"""
