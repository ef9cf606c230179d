-- uses: layout_versions
SELECT file_source, tag, bool_or(NOT is_child) AS has_base,
  bool_or(has_history_group IS NOT DISTINCT FROM 'Y') AS has_history, list(DISTINCT table_name) AS table_names
FROM layout_versions WHERE version_number = 242 GROUP BY ALL
