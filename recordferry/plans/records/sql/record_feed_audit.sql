WITH records AS (
  SELECT file_source, count(*) AS deliveries, count(DISTINCT change_id) AS changes,
    arg_max(source_deleted, (modification_count, change_id)) AS deleted,
    count(DISTINCT change_id) FILTER (highest > modification_count) AS late,
    count(DISTINCT modification_count) AS counts,
    max(modification_count)::BIGINT - min(modification_count) + 1 AS span
  FROM (SELECT *, max(modification_count) OVER (PARTITION BY file_source, is_history, record_key ORDER BY change_id)
          AS highest FROM legacy_records)
  GROUP BY file_source, is_history, record_key)
SELECT file_source, sum(deliveries)::BIGINT AS row_count, sum(changes)::BIGINT AS change_count,
  count(*) AS record_count, count(*) FILTER (deleted) AS deleted_records, sum(late)::BIGINT AS late_changes,
  sum(changes - counts)::BIGINT AS tied_changes, sum(span - counts)::BIGINT AS lost_changes
FROM records GROUP BY file_source
