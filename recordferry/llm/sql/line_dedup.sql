WITH lines AS (
    SELECT doc_id, unnest(parts) AS line, CAST(generate_subscripts(parts, 1) - 1 AS INTEGER) AS number
    FROM (SELECT doc_id, string_split(text, chr(10)) AS parts FROM documents)
),
windows AS (
    SELECT doc_id, number AS first_line, lead(number, 2) OVER onward AS last_line,
           [line, lead(line) OVER onward, lead(line, 2) OVER onward] AS content
    FROM lines
    WHERE regexp_matches(line, '[^ \x09-\x0D]')
    WINDOW onward AS (PARTITION BY doc_id ORDER BY number)
),
later AS (
    SELECT * FROM windows
    WHERE last_line IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY content ORDER BY doc_id, first_line) > 1
),
judged AS (
    SELECT *, EXISTS (FROM later WHERE later.doc_id = lines.doc_id AND number BETWEEN first_line AND last_line) AS goes
    FROM lines
)
SELECT doc_id,
       CASE WHEN count(line) > 0 THEN coalesce(string_agg(line, chr(10) ORDER BY number) FILTER (NOT goes), '') END AS text,
       count(*) FILTER (goes) AS n_removed_lines,
       coalesce(list(number ORDER BY number) FILTER (goes), []) AS removed_lines
FROM documents LEFT JOIN judged USING (doc_id)
GROUP BY doc_id
