-- uses: record_model_fields, field_routing_map
SELECT file_source, 'columns' AS model_part, count(*) AS row_count FROM model_uses GROUP BY ALL
UNION ALL SELECT file_source, 'tables', count(*) FROM table_boundaries GROUP BY ALL
UNION ALL SELECT file_source, 'fields', count(*) FROM record_model_fields GROUP BY ALL
UNION ALL SELECT file_source, 'routes', count(*) FROM field_routing_map GROUP BY ALL
