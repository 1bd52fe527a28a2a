"""DuckDB SQL equivalents of the queries in :mod:`cobiota.queries.upkeep`."""

from cobiota.queries.inputs_sql import VALID_FEED_CTE, LISTED_EDGES_CTE
from cobiota.schema import TABLE_SCHEMAS

_UNION = " UNION ALL "

MANAGE_TABLES = f"""
WITH sizes AS ({_UNION.join(f"SELECT '{table}' AS table_name, count(*) AS n FROM {table}" for table in TABLE_SCHEMAS)})
SELECT unnest(['created', 'loaded', 'created_again', 'dropped', 'recreated']) AS phase, table_name,
       unnest([true, true, true, false, true]) AS present, unnest([0, n, n, NULL, 0]) AS n_rows
FROM sizes
"""

_STUDY_FK_CHECK = "(study_id IS NULL OR study_id IN (FROM studies))"
_SAMPLE_FK_CHECK = """(study_id IS NULL OR sample_id IS NULL
    OR EXISTS (FROM good_samples p WHERE p.study_id = c.study_id AND p.sample_id = c.sample_id))"""
_TAXON_FK_CHECK = """(study_id IS NULL OR taxon IS NULL
    OR EXISTS (FROM good_taxonomy p WHERE p.study_id = c.study_id AND p.taxon = c.taxon))"""
_INPUT_AND_ACCEPTED_COUNTS = [
    f"SELECT '{table}', count(*), (SELECT count(*) FROM good_{table}) FROM {table}"
    for table in TABLE_SCHEMAS
]

APPEND_ROWS = f"""
WITH good_studies AS (FROM studies),
good_networks AS (FROM networks WHERE {_STUDY_FK_CHECK}),
good_taxonomy AS (SELECT DISTINCT * FROM taxonomy WHERE {_STUDY_FK_CHECK}),
good_samples AS (SELECT DISTINCT * FROM samples WHERE {_STUDY_FK_CHECK}),
good_sample_meta AS (FROM sample_meta c WHERE {_STUDY_FK_CHECK} AND {_SAMPLE_FK_CHECK}),
good_counts AS (FROM counts c WHERE {_STUDY_FK_CHECK} AND {_SAMPLE_FK_CHECK} AND {_TAXON_FK_CHECK}),
good_edges AS (FROM edges WHERE network_id IS NULL OR network_id IN (SELECT network_id FROM good_networks)),
tallies(table_name, offered, accepted) AS (
    {_UNION.join(_INPUT_AND_ACCEPTED_COUNTS)}
)
SELECT *, offered - accepted AS quarantined FROM tallies
"""

SQL_MODIFY = f"""
WITH feed AS (
    SELECT *, source IS NOT NULL AND target IS NOT NULL AS has_ends,
           network_id IN (SELECT network_id FROM networks) AS listed
    FROM (SELECT DISTINCT * FROM edge_feed)
),
added AS (SELECT network_id FROM feed WHERE has_ends AND listed),
all_at_once AS (SELECT network_id FROM feed WHERE NOT EXISTS (FROM feed WHERE NOT has_ends OR NOT listed)),
all_edges AS (SELECT network_id FROM edges UNION ALL FROM added UNION ALL FROM all_at_once),
changes(step, table_name, n, growth) AS (
    SELECT 1, 'studies', count(DISTINCT study_id), 1 FROM networks ANTI JOIN studies USING (study_id)
    UNION ALL SELECT 2, 'edges', count(*), 1 FROM all_at_once
    UNION ALL SELECT 3, 'edges', count(*), 1 FROM added
    UNION ALL SELECT 4, 'counts', count(*), 0 FROM counts WHERE abundance IS NULL OR abundance < 0
    UNION ALL SELECT 5, 'counts', count(*), -1 FROM counts WHERE abundance IS NULL OR abundance <= 0
    UNION ALL SELECT 6, 'networks', count(*), -1 FROM networks WHERE study_id IS NULL
    UNION ALL SELECT 6, 'edges', count(*), -1 FROM all_edges JOIN networks USING (network_id) WHERE study_id IS NULL
    UNION ALL SELECT 7, 'sample_meta', count(*), -1 FROM sample_meta
),
sizes AS ({_UNION.join(f"SELECT '{table}' AS table_name, count(*) AS size FROM {table}" for table in TABLE_SCHEMAS)})
SELECT step::INT AS step, table_name, step = 2 AND EXISTS (FROM feed WHERE NOT has_ends OR NOT listed) AS refused,
       coalesce(n, 0) AS n_changed,
       CASE WHEN (step, table_name) <> (7, 'sample_meta')
            THEN size + sum(coalesce(n * growth, 0)) OVER (PARTITION BY table_name ORDER BY step) END::BIGINT AS n_rows
FROM (SELECT *, unnest(range(1, 8)) AS step FROM sizes) LEFT JOIN changes USING (step, table_name)
"""

APPEND_EDGES = f"""
WITH {VALID_FEED_CTE}
SELECT feed_id, f.network_id,
       CASE WHEN f.source IS NULL OR f.target IS NULL THEN 'null_end'
            WHEN n.network_id IS NULL THEN 'unknown_network'
            WHEN NOT isfinite(f.weight) THEN 'bad_weight'
            ELSE 'appended' END AS status,
       g.source, g.target, g.weight
FROM (SELECT DISTINCT * FROM edge_feed) f
LEFT JOIN networks n ON n.network_id = f.network_id
LEFT JOIN good_feed g USING (feed_id)
"""

UPSERT_EDGES = f"""
WITH {VALID_FEED_CTE}, {LISTED_EDGES_CTE},
winners AS (
    FROM good_feed
    QUALIFY row_number() OVER (PARTITION BY network_id, source, target ORDER BY sent_at DESC, feed_id DESC) = 1
)
SELECT network_id, source, target, weight, 'kept' AS origin
FROM listed ANTI JOIN winners USING (network_id, source, target)
UNION ALL SELECT network_id, source, target, weight, 'updated'
FROM winners SEMI JOIN listed USING (network_id, source, target)
UNION ALL SELECT network_id, source, target, weight, 'inserted'
FROM winners ANTI JOIN listed USING (network_id, source, target)
"""

COPY_NETWORK = f"""
WITH {LISTED_EDGES_CTE}
FROM (SELECT 'copy_' || network_id AS network_id, study_id, source, target, weight FROM listed)
ANTI JOIN networks USING (network_id)
"""

REFRESH_NETWORK_SUMMARY = """
SELECT network_id, study_id, count(DISTINCT node) AS node_num, count(node) // 2 AS edge_num
FROM networks LEFT JOIN (SELECT network_id, unnest([source, target]) AS node FROM edges) USING (network_id)
GROUP BY ALL
"""

_DELETE_PREDICATES = dict.fromkeys(TABLE_SCHEMAS, "study_id IN (FROM doomed)") | {
    "edges": "network_id IN (SELECT network_id FROM networks SEMI JOIN doomed USING (study_id))"
}
_TOTAL_AND_DELETED_COUNTS = [
    f"SELECT '{table}', count(*), count(*) FILTER ({predicate}) FROM {table}"
    for table, predicate in _DELETE_PREDICATES.items()
]
_DELETION_SUMMARY = f"""
tallies(table_name, rows_before, rows_deleted) AS ({_UNION.join(_TOTAL_AND_DELETED_COUNTS)})
SELECT *, rows_before - rows_deleted AS rows_after FROM tallies
"""

DELETE_STUDIES = f"""
WITH doomed AS (
    SELECT study_id FROM sample_meta SEMI JOIN studies USING (study_id)
    WHERE property = 'qc_status' AND text_value = 'contaminated'
), {_DELETION_SUMMARY}"""

CASCADE_DELETE = f"""
WITH doomed AS (
    SELECT study_id FROM studies LEFT JOIN samples USING (study_id) GROUP BY study_id HAVING count(sample_id) < 20
), {_DELETION_SUMMARY}"""

DELETE_NETWORKS = """
SELECT network_id, count(*) FILTER (isfinite(weight) AND weight <> 0) = 0 AS deleted,
       count(source) AS edges_before, if(deleted, 0, edges_before) AS edges_after
FROM networks LEFT JOIN edges USING (network_id) GROUP BY network_id
"""

SQL_QUERY = """
SELECT study_id, phylum, count(DISTINCT sample_id) AS n_samples, sum(abundance) AS total
FROM counts
SEMI JOIN (FROM sample_meta WHERE property = 'ph' AND num_value BETWEEN 5.5 AND 6.5) USING (study_id, sample_id)
JOIN taxonomy USING (study_id, taxon)
WHERE abundance > 0 AND isfinite(abundance) GROUP BY ALL
"""

CHECK_FOREIGN_KEYS = _UNION.join(
    f"""
SELECT '{child}' AS child_table, '{parent}' AS parent_table, {study_expr}::VARCHAR AS study_id,
       {item_expr}::VARCHAR AS item_id, count(*) AS n_rows
FROM (FROM (SELECT {key} FROM {child}) WHERE COLUMNS(*) IS NOT NULL) ANTI JOIN {parent} USING ({key}) GROUP BY {key}
"""
    for children, parent, key, study_expr, item_expr in [
        (
            ["networks", "taxonomy", "samples", "sample_meta", "counts"],
            "studies",
            "study_id",
            "study_id",
            "NULL",
        ),
        (["edges"], "networks", "network_id", "NULL", "network_id"),
        (
            ["sample_meta", "counts"],
            "samples",
            "study_id, sample_id",
            "study_id",
            "sample_id",
        ),
        (["counts"], "taxonomy", "study_id, taxon", "study_id", "taxon"),
    ]
    for child in children
)

CHECK_KEYS = _UNION.join(
    f"""
SELECT '{table}' AS table_name, coalesce(sum(n), 0)::BIGINT AS n_rows,
       coalesce(sum(n) FILTER (NOT whole), 0)::BIGINT AS null_key_rows,
       count(*) FILTER (whole AND n > 1) AS repeated_keys,
       coalesce(sum(n - 1) FILTER (whole), 0)::BIGINT AS surplus_rows
FROM (SELECT [{key}] AS key, count(*) AS n, list_count(key) = len(key) AS whole FROM {table} GROUP BY key)
"""
    for table, key in {
        "studies": "study_id",
        "networks": "network_id",
        "taxonomy": "study_id, taxon",
        "samples": "study_id, sample_id",
        "sample_meta": "study_id, sample_id, property",
        "counts": "study_id, taxon, sample_id",
        "edges": "network_id, least(source, target), greatest(source, target)",
    }.items()
)

STUDY_SUMMARY = """
SELECT study_id,
       (SELECT count(*) FROM taxonomy t WHERE t.study_id = s.study_id) AS tax_num,
       (SELECT count(*) FROM samples m WHERE m.study_id = s.study_id) AS sample_num,
       array(SELECT network_id FROM networks n WHERE n.study_id = s.study_id ORDER BY network_id) AS network_ids
FROM studies s
"""

SQL_BULK_VALUES = """
WITH feed AS (
    SELECT DISTINCT feed_id, network_id, least(source, target) AS a, greatest(source, target) AS b, weight
    FROM edge_feed WHERE source IS NOT NULL AND target IS NOT NULL
),
inserted(network_id, a, b, weight) AS (
    SELECT network_id, least(source, target), greatest(source, target), if(isfinite(weight), weight, NULL) FROM edges
    UNION ALL
    SELECT network_id, a, b, NULL FROM feed SEMI JOIN networks USING (network_id)
),
sent AS (
    SELECT network_id, a, b, list(weight ORDER BY feed_id) FILTER (isfinite(weight)) AS weights,
           bool_or(NOT isfinite(weight)) AS spoilt
    FROM feed GROUP BY ALL
)
SELECT network_id, a AS source, b AS target,
       list_reduce(list_prepend(weight, weights), lambda mean, next: coalesce((mean + next) / 2, next)) AS weight
FROM inserted LEFT JOIN sent USING (network_id, a, b) WHERE spoilt IS NOT TRUE
"""
