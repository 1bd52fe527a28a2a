"""DuckDB reference queries for the :mod:`cobiota.queries.topology` results that can be expressed in SQL."""

from cobiota.queries.inputs_sql import LINKS_CTE, LISTED_EDGES_CTE, labelled_edges_cte
from cobiota.schema import Rank

_RANKED_NODES_CTE = f"""{LINKS_CTE},
ranked AS (
    SELECT network_id, study_id, node, count(*) AS degree,
           (row_number() OVER (PARTITION BY network_id ORDER BY count(*) DESC, node))::INT AS hub_rank
    FROM arcs GROUP BY network_id, study_id, node
)"""

HUB_TAXA = f"""
WITH {_RANKED_NODES_CTE}
SELECT network_id, hub_rank, node, degree, genus
FROM ranked r LEFT JOIN taxonomy t ON t.study_id = r.study_id AND t.taxon = node WHERE hub_rank <= 10
"""

PHYLUM_ASSORTATIVITY = f"""
WITH {labelled_edges_cte(Rank.Phylum)},
links AS (
    SELECT DISTINCT network_id, source, target, a, b FROM labelled
    WHERE source <> target AND a IS NOT NULL AND b IS NOT NULL
),
totals AS (SELECT network_id, count(*) AS n_links, count(*) FILTER (a = b) AS n_within FROM links GROUP BY ALL),
ends AS (SELECT *, count(*) AS n FROM (SELECT network_id, unnest([a, b]) AS label FROM links) GROUP BY ALL),
chance AS (
    SELECT network_id, n_links, n_within, count(*) AS labels, sum((n / n_links / 2) ** 2) AS s
    FROM totals JOIN ends USING (network_id) GROUP BY ALL
)
SELECT network_id, n_links, n_within,
       CASE WHEN labels > 1 THEN round((n_within / n_links - s) / (1 - s), 9) END AS assortativity
FROM chance
"""

SIGNED_TRIANGLES = f"""
WITH {LISTED_EDGES_CTE},
links AS (
    SELECT network_id, source, target, (min(sign) < 0)::INT AS negative FROM listed
    WHERE sign <> 0 AND source <> target GROUP BY ALL HAVING min(sign) = max(sign)
),
triangles AS (
    SELECT x.network_id, x.negative + y.negative + z.negative AS negatives
    FROM links x
    JOIN links y ON y.network_id = x.network_id AND y.source = x.target
    JOIN links z ON z.network_id = x.network_id AND z.source = x.source AND z.target = y.target
)
SELECT network_id, (SELECT count(*) FROM links l WHERE l.network_id = n.network_id) AS n_links,
       count(*) FILTER (negatives = 0) AS ppp, count(*) FILTER (negatives = 1) AS ppn,
       count(*) FILTER (negatives = 2) AS pnn, count(*) FILTER (negatives = 3) AS nnn
FROM networks n LEFT JOIN triangles USING (network_id) GROUP BY network_id
"""

NETWORK_COMPONENTS = f"""
WITH RECURSIVE {LINKS_CTE},
reach(network_id, node, component) USING KEY (network_id, node) AS (
    SELECT DISTINCT network_id, node, node FROM (SELECT network_id, unnest([source, target]) AS node FROM listed)
    UNION ALL
    SELECT a.network_id, a.partner, min(r.component)
    FROM reach r
    JOIN arcs a ON a.network_id = r.network_id AND a.node = r.node
    JOIN recurring.reach known ON known.network_id = a.network_id AND known.node = a.partner
    WHERE r.component < known.component GROUP BY a.network_id, a.partner
)
SELECT *, count(*) OVER (PARTITION BY network_id, component) AS component_size FROM reach
"""

HUB_DISTANCES = f"""
WITH RECURSIVE {_RANKED_NODES_CTE},
reach(network_id, node, hops) USING KEY (network_id, node) AS (
    SELECT network_id, node, 0 FROM ranked WHERE hub_rank = 1
    UNION ALL
    SELECT DISTINCT a.network_id, a.partner, r.hops + 1
    FROM reach r
    JOIN arcs a ON a.network_id = r.network_id AND a.node = r.node
    ANTI JOIN recurring.reach known ON known.network_id = a.network_id AND known.node = a.partner
)
SELECT network_id, node, hub, hops
FROM ranked
JOIN (SELECT network_id, node AS hub FROM ranked WHERE hub_rank = 1) USING (network_id)
LEFT JOIN reach USING (network_id, node)
"""
