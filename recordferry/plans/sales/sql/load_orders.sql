-- uses: entity_project
SELECT DISTINCT ON (order_id) * FROM entity_project ORDER BY last_edited_when DESC
