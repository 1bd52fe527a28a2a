"""DuckDB batch reference queries for the final results of :mod:`cobiota.queries.streams`."""

from cobiota.queries.inputs_sql import CELLS_CTE, VALID_FEED_CTE, LISTED_EDGES_CTE

STREAM_INTERSECTION = f"""
WITH {VALID_FEED_CTE}
SELECT source, target, sign, count(*) AS support, count(DISTINCT network_id) AS n_networks
FROM good_feed GROUP BY ALL HAVING count(*) >= 2
"""

STREAM_DIFFERENCE = f"""
WITH {VALID_FEED_CTE}, {LISTED_EDGES_CTE}
SELECT * FROM (
    SELECT study_id, source, target, network_id, 'stored' AS origin FROM listed
    UNION ALL SELECT study_id, source, target, network_id, 'feed' FROM good_feed
)
WHERE study_id IS NOT NULL QUALIFY count(*) OVER (PARTITION BY study_id, source, target) = 1
"""

STREAM_GENUS_LINKS = f"""
WITH {VALID_FEED_CTE}
SELECT network_id, least(s.genus, t.genus) AS genus_a, greatest(s.genus, t.genus) AS genus_b, sign, count(*) AS n_edges
FROM good_feed f
JOIN taxonomy s ON s.study_id = f.study_id AND s.taxon = source AND s.genus IS NOT NULL
JOIN taxonomy t ON t.study_id = f.study_id AND t.taxon = target AND t.genus IS NOT NULL
GROUP BY ALL
"""

STREAM_UPLOAD_WINDOWS = f"""
WITH {VALID_FEED_CTE}
SELECT sent_at::DATE AS sent_on, study_id, count(*) AS n_rows,
       count(*) FILTER (feed_id NOT IN (SELECT feed_id FROM good_feed)) AS n_refused,
       count(*) FILTER (received_at > sent_at + INTERVAL 3600 SECONDS) AS n_late
FROM (SELECT DISTINCT * FROM edge_feed) LEFT JOIN networks USING (network_id) GROUP BY sent_on, study_id
"""

STREAM_SAMPLE_TOTALS = f"""
WITH {CELLS_CTE} SELECT study_id, sample_id, phylum, sum(x) AS total, sum(n_rows)::BIGINT AS n_rows FROM cells GROUP BY ALL
"""
