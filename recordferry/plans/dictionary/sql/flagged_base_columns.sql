-- Non-repeating rows with a defaulted record type, and whether that type has repeating rows.
SELECT *, max((occurrence_flag IS NOT DISTINCT FROM 1)::INT)
  OVER (PARTITION BY version_number, file_source, record_type) AS dw_rectype_reoccur
FROM (SELECT * REPLACE (coalesce(nullif(record_type, ''), 'No Rectype') AS record_type) FROM data_dictionary)
QUALIFY occurrence_flag = 0
