-- uses: rectype_column_resolve, history_rectype_flag
SELECT *, 'N' AS branch FROM rectype_column_resolve UNION ALL SELECT *, 'Y' FROM history_rectype_flag
