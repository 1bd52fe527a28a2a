"""DuckDB SQL equivalents of the exact (non-approximate) queries in :mod:`cobiota.queries.abundance`."""

from cobiota.queries.inputs_sql import CELLS_CTE, HABITATS_CTE, LINKS_CTE
from cobiota.schema import RANK_COLUMNS, Rank

ABUNDANCE_BY_RANK = f"""
WITH {CELLS_CTE},
at_ranks AS (
    SELECT study_id, sample_id, x, unnest({[rank.name for rank in Rank]}) AS tax_rank,
           unnest([{", ".join(RANK_COLUMNS)}]) AS label
    FROM cells
)
SELECT study_id, tax_rank, label, sum(x) AS total, count(DISTINCT sample_id) AS n_samples,
       sum(x) / sum(sum(x)) OVER (PARTITION BY study_id, tax_rank) AS share
FROM at_ranks GROUP BY study_id, tax_rank, label
"""

_SHARES_CTE = f"{CELLS_CTE}, shares AS (SELECT *, x / sum(x) OVER (PARTITION BY study_id, sample_id) AS p FROM cells)"

SAMPLE_DIVERSITY = f"""
WITH {_SHARES_CTE}
SELECT study_id, sample_id, coalesce(sum(x), 0) AS depth, count(x) AS richness,
       0 - sum(p * ln(p)) AS shannon, 1 - sum(p * p) AS simpson
FROM (SELECT DISTINCT * FROM samples) LEFT JOIN shares USING (study_id, sample_id) GROUP BY ALL
"""

CORE_TAXA = f"""
WITH {CELLS_CTE}, {LINKS_CTE},
core AS (
    SELECT study_id, taxon,
           count(*) / (SELECT count(DISTINCT s.sample_id) FROM samples s WHERE s.study_id = c.study_id) AS prevalence
    FROM cells c GROUP BY study_id, taxon
)
SELECT c.study_id, taxon, prevalence, count(DISTINCT network_id) AS n_networks, count(DISTINCT partner) AS n_partners
FROM core c LEFT JOIN arcs a ON a.study_id = c.study_id AND a.node = c.taxon
WHERE prevalence >= 0.75 GROUP BY ALL
"""

HABITAT_PROFILES = f"""
WITH {_SHARES_CTE}, {HABITATS_CTE},
used AS (FROM shares JOIN habitats USING (study_id, sample_id)),
sizes AS (SELECT habitat, count(DISTINCT (study_id, sample_id)) AS n FROM used GROUP BY habitat)
SELECT habitat, phylum, count(DISTINCT (study_id, sample_id)) AS n_present, sum(p) / n AS mean_share
FROM used JOIN sizes USING (habitat) GROUP BY habitat, phylum, n
"""

SAMPLE_SHEET = f"""
WITH {HABITATS_CTE}
SELECT study_id, sample_id, habitat,
       max(num_value) FILTER (property = 'ph' AND isfinite(num_value)) AS ph,
       max(num_value) FILTER (property = 'temperature_c' AND isfinite(num_value)) AS temperature_c,
       max(num_value) FILTER (property = 'depth_m' AND isfinite(num_value)) AS depth_m,
       count(DISTINCT property) AS n_properties
FROM samples LEFT JOIN habitats USING (study_id, sample_id) LEFT JOIN sample_meta USING (study_id, sample_id)
GROUP BY ALL
"""

EDGE_ABUNDANCE_CORRELATION = f"""
WITH {CELLS_CTE}, {LINKS_CTE},
pairs AS (
    SELECT DISTINCT l.study_id, source, target FROM links l
    JOIN taxonomy s ON s.study_id = l.study_id AND s.taxon = source
    JOIN taxonomy t ON t.study_id = l.study_id AND t.taxon = target
),
grid AS (
    SELECT p.*, coalesce(a.x, 0) AS x, coalesce(b.x, 0) AS y
    FROM pairs p JOIN (SELECT DISTINCT * FROM samples) s USING (study_id)
    LEFT JOIN cells a ON a.study_id = p.study_id AND a.sample_id = s.sample_id AND a.taxon = source
    LEFT JOIN cells b ON b.study_id = p.study_id AND b.sample_id = s.sample_id AND b.taxon = target
)
SELECT study_id, source, target, count(*) FILTER (x > 0 AND y > 0) AS n_both,
       CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN round(corr(x, y), 9) END AS correlation
FROM grid GROUP BY ALL
"""

FAMILY_PH_CORRELATION = f"""
WITH {CELLS_CTE},
used AS (
    SELECT study_id, sample_id, max(num_value) AS ph FROM sample_meta SEMI JOIN cells USING (study_id, sample_id)
    WHERE property = 'ph' AND isfinite(num_value) GROUP BY ALL
),
shares AS (
    SELECT study_id, sample_id, family, sum(x) / sum(sum(x)) OVER (PARTITION BY study_id, sample_id) AS p
    FROM cells SEMI JOIN used USING (study_id, sample_id) GROUP BY study_id, sample_id, family
),
grid AS (
    SELECT family, ph, coalesce(p, 0) AS p
    FROM (SELECT *, unnest((SELECT list(DISTINCT family) FROM shares)) AS family FROM used)
    LEFT JOIN shares USING (study_id, sample_id, family)
)
SELECT family, count(*) FILTER (p > 0) AS n_present,
       CASE WHEN min(p) < max(p) AND min(ph) < max(ph) THEN round(corr(p, ph), 9) END AS correlation
FROM grid WHERE family IS NOT NULL GROUP BY family
"""

INFER_NETWORKS = f"""
WITH {CELLS_CTE},
sampled AS (
    SELECT * FROM (SELECT DISTINCT * FROM samples SEMI JOIN studies USING (study_id))
    QUALIFY count(*) OVER (PARTITION BY study_id) >= 3
),
grid AS (
    SELECT study_id, taxon, sample_id, coalesce(x, 0) - avg(coalesce(x, 0)) OVER (PARTITION BY study_id, taxon) AS x
    FROM sampled JOIN (SELECT DISTINCT study_id, taxon FROM taxonomy) USING (study_id)
    LEFT JOIN cells USING (study_id, sample_id, taxon)
),
profiles AS (SELECT study_id, taxon, list(x ORDER BY sample_id) AS xs FROM grid GROUP BY ALL HAVING min(x) < max(x))
SELECT 'inferred_' || study_id AS network_id, study_id, a.taxon AS source, b.taxon AS target,
       round(list_cosine_similarity(a.xs, b.xs), 9) AS weight
FROM profiles a JOIN profiles b USING (study_id) WHERE a.taxon < b.taxon AND abs(weight) >= 0.7
"""
