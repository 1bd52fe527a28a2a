"""DuckDB SQL equivalents of the queries in :mod:`cobiota.queries.files` that need no file parsing."""

NAME_DATASETS = """
SELECT file_name, new_name AS name
FROM matrix_files LEFT JOIN name_map ON file_stem = split_part(file_name, '.', 1)
"""

LINK_NETWORKS_TO_STUDIES = """
SELECT file_name, new_name AS name, study_id
FROM network_files
LEFT JOIN name_map ON file_stem = split_part(file_name, '.', 1)
LEFT JOIN source_map ON network_id = new_name
"""
