-- uses: storage_casts
SELECT DISTINCT ON (order_line_id) * FROM storage_casts ORDER BY last_edited_when DESC
