-- uses: union_current_history
SELECT 'PROD-' || version_number AS partition_key, file_source AS row_key,
  coalesce(max(nullif(rectype, 'No Rectype')), 'No Rectype') AS rectype, 1 AS is_active, version_number
FROM union_current_history
GROUP BY version_number, file_source
