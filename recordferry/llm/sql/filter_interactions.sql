WITH RECURSIVE filter_orders(filter_order) AS (
    SELECT ''
    UNION ALL
    SELECT filter_order || letter FROM filter_orders, unnest(['A', 'B', 'C', 'D', 'E']) letters(letter)
    WHERE NOT contains(filter_order, letter)
), texts AS (
    SELECT doc_id, coalesce(lang, '') AS part, coalesce(text, '') AS body, regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words
    FROM documents
), judged AS (
    SELECT doc_id, part, list_filter([
        if(len(words) < 200, 'A', NULL),
        if(100 * len(list_distinct(words)) < 50 * len(words), 'B', NULL),
        if(100 * len(regexp_extract_all(body, '[A-Z]')) > 3 * length(body), 'C', NULL),
        if(regexp_matches(body, '[#$%&*|]'), 'D', NULL),
        if(doc_id > min(doc_id) OVER (PARTITION BY body), 'E', NULL)
    ], lambda letter: letter IS NOT NULL) AS failed
    FROM texts
), outcomes AS (
    SELECT part, filter_order, step::INTEGER AS step, quality, toxic, len(failed) AS failures,
           list_contains(failed, filter_order[step]) AS fails,
           list_has_any(failed, string_split(filter_order, '')[1:step - 1]) AS is_gone
    FROM judged LEFT JOIN labels USING (doc_id), filter_orders, range(1, 6) steps(step)
    WHERE length(filter_order) = 5
), counts AS (
    SELECT part, filter_order, step,
           count(*) FILTER (NOT fails AND NOT is_gone) AS kept,
           count(*) FILTER (fails AND NOT is_gone) AS removed,
           count(*) FILTER (fails AND is_gone) AS redundant,
           count(*) FILTER (fails AND failures = 1) AS unique_fails,
           count(*) FILTER (fails AND NOT is_gone AND quality = 1) AS good_lost,
           count(*) FILTER (fails AND NOT is_gone AND toxic = 1) AS toxic_lost
    FROM outcomes GROUP BY ALL
)
SELECT *, (sum(removed) OVER (PARTITION BY part, filter_order[step]))::BIGINT AS shapley FROM counts
