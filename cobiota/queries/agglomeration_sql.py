"""DuckDB SQL equivalents of the queries in :mod:`cobiota.queries.agglomeration`."""

from itertools import pairwise

from cobiota.queries.inputs_sql import LISTED_EDGES_CTE, labelled_edges_cte
from cobiota.schema import RANK_COLUMNS, Rank

_NODES_CTE = """
nodes AS (
    SELECT network_id, source AS node, a AS label FROM labelled UNION SELECT network_id, target, b FROM labelled
)"""


def _merged_taxa_sql(rank: Rank) -> str:
    lineage = ", ".join(
        r.column if r.depth <= rank.depth else f"NULL::VARCHAR AS {r.column}"
        for r in Rank
    )
    return f"""
SELECT study_id, '{rank.name}:' || {rank.column} AS taxon, {lineage}, count(*) OVER labels AS n_members
FROM taxonomy t WHERE {rank.column} IS NOT NULL
WINDOW labels AS (PARTITION BY study_id, {rank.column}) QUALIFY t.taxon = min(t.taxon) OVER labels
"""


def _agglomeration_step_cte(input_cte: str, rank: Rank, signed: bool) -> str:
    """Build the CTEs for one agglomeration step.

    ``<rank>_derived`` holds the edges of the networks that change; ``<rank>_latest`` adds the unchanged networks.
    """
    r = rank.column
    sign = "sign(weight)::DOUBLE" if signed else "NULL::DOUBLE"
    return f"""
{r}_rows AS MATERIALIZED (
    SELECT e.*, s.{r} AS a, t.{r} AS b, a IS NOT NULL AND b IS NOT NULL AS both_labelled,
           both_labelled AND count(*) OVER (
               PARTITION BY base_id, both_labelled, least(a, b), greatest(a, b), {sign}
           ) > 1 AS merges,
           merges OR ((a IS NULL) <> (b IS NULL) AND weight IS NOT NULL) AS collapses
    FROM {input_cte} e
    LEFT JOIN lineages s ON s.study_id = e.study_id AND s.taxon = e.source
    LEFT JOIN lineages t ON t.study_id = e.study_id AND t.taxon = e.target
),
{r}_renamed AS MATERIALIZED (
    SELECT base_id, label, '{rank.name}:' || label AS id
    FROM (SELECT base_id, unnest([source, target]) AS node, unnest([a, b]) AS label, merges FROM {r}_rows)
    WHERE label IS NOT NULL GROUP BY base_id, label HAVING count(DISTINCT node) > 1 OR bool_or(merges)
),
{r}_moved AS MATERIALIZED (
    SELECT e.base_id, study_id, least(coalesce(s.id, source), coalesce(t.id, target)) AS source,
           greatest(coalesce(s.id, source), coalesce(t.id, target)) AS target,
           if(merges, {sign}, weight) AS weight, collapses
    FROM {r}_rows e
    LEFT JOIN {r}_renamed s ON s.base_id = e.base_id AND s.label = a
    LEFT JOIN {r}_renamed t ON t.base_id = e.base_id AND t.label = b
    WHERE e.base_id IN (SELECT base_id FROM {r}_renamed)
),
{r}_derived AS MATERIALIZED (
    SELECT DISTINCT * EXCLUDE collapses FROM {r}_moved WHERE collapses
    UNION ALL SELECT * EXCLUDE collapses FROM {r}_moved WHERE NOT collapses
),
{r}_latest AS MATERIALIZED (FROM {r}_derived UNION ALL FROM {input_cte} ANTI JOIN {r}_renamed USING (base_id))"""


def _derived_networks_cte(ranks: list[Rank], signed: bool) -> str:
    input_ctes = ["bases", *[f"{rank.column}_latest" for rank in ranks]]
    selects = [
        f"SELECT '{rank.name}_' || base_id AS network_id, * FROM {rank.column}_derived"
        for rank in ranks
    ]
    return f"""{LISTED_EDGES_CTE},
bases AS (SELECT network_id AS base_id, study_id, source, target, weight FROM listed),
lineages AS MATERIALIZED (FROM taxonomy UNION ALL BY NAME FROM ({MERGED_TAXONOMY})),
{",".join(_agglomeration_step_cte(input_cte, rank, signed) for input_cte, rank in zip(input_ctes, ranks))},
derived AS ({" UNION ALL ".join(selects)})"""


MERGED_TAXONOMY = "UNION ALL".join(_merged_taxa_sql(rank) for rank in Rank)

LINEAGE_CONFLICTS = "UNION ALL".join(f"""
SELECT study_id, '{Rank(label).name}' AS tax_rank, {label} AS label, list_sort(list(DISTINCT {parent})) AS parents,
       count(*) AS n_taxa
FROM taxonomy WHERE {label} IS NOT NULL AND {parent} IS NOT NULL GROUP BY ALL HAVING count(DISTINCT {parent}) > 1
""" for parent, label in pairwise(RANK_COLUMNS))

MERGEABLE_EDGES = f"""
WITH {labelled_edges_cte(Rank.Family)}
SELECT network_id, least(a, b) AS label_a, greatest(a, b) AS label_b, sign, count(*) AS n_edges,
       list(source ORDER BY source, target) AS sources, list(target ORDER BY source, target) AS targets
FROM labelled WHERE a IS NOT NULL AND b IS NOT NULL GROUP BY ALL HAVING count(*) > 1
"""

MERGEABLE_TAXA = f"""
WITH {labelled_edges_cte(Rank.Family)}, {_NODES_CTE}
SELECT network_id, label, count(*) AS n_nodes, list(node ORDER BY node) AS nodes
FROM nodes WHERE label IS NOT NULL GROUP BY ALL HAVING count(*) > 1
"""

MERGE_EDGE_PAIR = f"""
WITH {labelled_edges_cte(Rank.Genus)},
oriented AS (
    SELECT *, if(a < b, source, target) AS first_end, if(a < b, target, source) AS second_end,
           (network_id, a <> b, least(a, b), greatest(a, b), sign) AS kind
    FROM labelled
),
ranked AS (SELECT *, dense_rank() OVER (PARTITION BY kind ORDER BY first_end, second_end) AS place FROM oriented),
marked AS (
    SELECT *, coalesce(a <> b, false) AND place <= 2 AND max(place) OVER (PARTITION BY kind) >= 2 AS chosen FROM ranked
),
added AS (
    SELECT network_id, sign, 'Genus:' || md5(min(first_end) || '|' || max(first_end)) AS x,
           'Genus:' || md5(min(second_end) || '|' || max(second_end)) AS y
    FROM marked WHERE chosen GROUP BY network_id, sign, kind
)
SELECT network_id, source, target, weight, false AS merged FROM marked WHERE NOT chosen
UNION ALL SELECT network_id, least(x, y), greatest(x, y), sign::DOUBLE, true FROM added
"""

MERGE_TAXA = f"""
WITH {labelled_edges_cte(Rank.Genus)}, {_NODES_CTE},
shared AS (SELECT network_id, label, 'Genus:' || label AS id FROM nodes GROUP BY ALL HAVING count(label) > 1),
moved AS (
    SELECT e.network_id, least(coalesce(s.id, source), coalesce(t.id, target)) AS source,
           greatest(coalesce(s.id, source), coalesce(t.id, target)) AS target, weight,
           coalesce(s.id, t.id) IS NOT NULL AND weight IS NOT NULL AS collapses
    FROM labelled e
    LEFT JOIN shared s ON s.network_id = e.network_id AND s.label = a
    LEFT JOIN shared t ON t.network_id = e.network_id AND t.label = b
)
SELECT DISTINCT * EXCLUDE collapses FROM moved WHERE collapses
UNION ALL SELECT * EXCLUDE collapses FROM moved WHERE NOT collapses
"""

AGGLOMERATE_SIGNED = f"WITH {_derived_networks_cte([Rank.Genus], True)} SELECT network_id, source, target, weight FROM derived"

AGGLOMERATE_UNSIGNED = f"WITH {_derived_networks_cte([Rank.Phylum], False)} SELECT network_id, source, target, weight FROM derived"

AGGLOMERATE_CASCADE = f"""
WITH {_derived_networks_cte(Rank.Kingdom.from_species(), True)}
SELECT base_id, network_id, source, target, weight FROM derived
"""

AGGLOMERATE_CASCADE_UNSIGNED = f"""
WITH {_derived_networks_cte(Rank.Family.from_species(), False)}
SELECT base_id, network_id, source, target, weight FROM derived
"""

NETWORK_LINEAGE = f"""
WITH {_derived_networks_cte(Rank.Kingdom.from_species(), True)},
sizes AS (
    SELECT network_id, count(DISTINCT node) AS node_num, count(*) // 2 AS edge_num
    FROM (SELECT network_id, unnest([source, target]) AS node FROM derived) GROUP BY network_id
),
steps AS (
    SELECT network_id AS base_id, unnest({[rank.name for rank in reversed(Rank)]}) AS tax_rank, unnest(range(7)) AS step
    FROM networks
)
SELECT base_id, tax_rank,
       coalesce(lag(network_id IGNORE NULLS) OVER (PARTITION BY base_id ORDER BY step), base_id) AS parent_id,
       network_id IS NULL AS skipped, network_id, node_num, edge_num
FROM steps LEFT JOIN sizes ON network_id = tax_rank || '_' || base_id
"""
