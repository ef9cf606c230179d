SELECT path, try_cast(regexp_replace(split_part(path, '/', -1), '[^0-9]', '', 'g') AS INT) AS version_number
FROM workbooks
