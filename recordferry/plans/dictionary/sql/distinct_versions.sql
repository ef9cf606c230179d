-- uses: group_distinct
SELECT DISTINCT version_number FROM group_distinct
