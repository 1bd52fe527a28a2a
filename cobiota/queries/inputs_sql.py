"""Common table expressions shared by the DuckDB reference queries."""

from cobiota.schema import Rank

LISTED_EDGES_CTE = """
listed AS (
    SELECT network_id, study_id, least(source, target) AS source, greatest(source, target) AS target,
           CASE WHEN isfinite(e.weight) THEN e.weight END AS weight,
           CASE WHEN isfinite(e.weight) THEN sign(e.weight)::INT END AS sign
    FROM edges e JOIN networks USING (network_id)
)"""

LINKS_CTE = f"""{LISTED_EDGES_CTE},
links AS (SELECT DISTINCT network_id, study_id, source, target FROM listed WHERE source <> target),
arcs AS (
    SELECT network_id, study_id, source AS node, target AS partner FROM links
    UNION ALL SELECT network_id, study_id, target, source FROM links
)"""

VALID_FEED_CTE = """
good_feed AS (
    SELECT feed_id, sent_at, network_id, study_id, least(source, target) AS source,
           greatest(source, target) AS target, weight, sign(weight)::INT AS sign
    FROM (SELECT DISTINCT * FROM edge_feed) f JOIN networks USING (network_id)
    WHERE f.source IS NOT NULL AND f.target IS NOT NULL AND coalesce(isfinite(weight), true)
)"""

CELLS_CTE = """
cells AS (
    SELECT t.*, sample_id, sum(abundance) AS x, count(*) AS n_rows
    FROM counts SEMI JOIN samples USING (study_id, sample_id) JOIN taxonomy t USING (study_id, taxon)
    WHERE abundance > 0 AND isfinite(abundance)
    GROUP BY ALL
)"""

HABITATS_CTE = """
habitats AS (
    SELECT study_id, sample_id, any_value(lower(trim(text_value, ' '))) AS habitat
    FROM sample_meta
    WHERE property = 'habitat' AND trim(text_value, ' ') <> '' AND study_id IS NOT NULL AND sample_id IS NOT NULL
    GROUP BY study_id, sample_id
    HAVING count(DISTINCT lower(trim(text_value, ' '))) = 1
)"""


def labelled_edges_cte(rank: Rank) -> str:
    """Build the ``listed`` and ``labelled`` CTEs; ``a`` and ``b`` are the nullable source and target labels."""
    return f"""{LISTED_EDGES_CTE},
labelled AS (
    SELECT e.*, s.{rank.column} AS a, t.{rank.column} AS b
    FROM listed e
    LEFT JOIN taxonomy s ON s.study_id = e.study_id AND s.taxon = e.source
    LEFT JOIN taxonomy t ON t.study_id = e.study_id AND t.taxon = e.target
)"""
