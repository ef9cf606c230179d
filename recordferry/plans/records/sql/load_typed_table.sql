-- uses: live_records, occurrences
WITH records AS (FROM live_records WHERE file_source = 'WAYBILL' AND record_type = 'HDR' AND NOT is_history),
checked AS (
  SELECT change_id, field_name, raw_value, trim(raw_value, ' ') AS bare,
    bare[1:4] <> '0000' AND try_cast(bare[1:10] AS DATE) IS NOT NULL AS is_day,
    CASE field_name
      WHEN 'DATE' THEN regexp_full_match(bare, '\d{4}-\d\d-\d\d') AND is_day
      WHEN 'TIME' THEN regexp_full_match(bare, '([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
      WHEN 'TRIP_NBR' THEN regexp_full_match(bare, '[+-]?\d+') AND try_cast(bare AS INT) IS NOT NULL
      WHEN 'CARGO_SER' THEN regexp_full_match(bare, '[+-]?\d+') AND try_cast(bare AS BIGINT) IS NOT NULL
      WHEN 'UNIT_QTY' THEN regexp_full_match(bare, '[+-]?\d+') AND try_cast(bare AS SMALLINT) IS NOT NULL
      WHEN 'BILL_AMT' THEN regexp_full_match(bare, '[+-]?0*\d{1,9}(\.\d{1,2}0*)?')
      WHEN 'ACCT_REF' THEN regexp_full_match(bare, '[+-]?0*\d{1,28}(\.0+)?')
      WHEN 'LOAD_TS' THEN is_day
        AND regexp_full_match(bare, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,7})?')
    END AS is_valid
  FROM occurrences SEMI JOIN records USING (change_id) WHERE occurrence = 1),
gathered AS (
  SELECT change_id,
    map_from_entries(list((field_name, CASE WHEN is_valid THEN bare WHEN is_valid IS NULL THEN raw_value END))) AS f,
    string_agg(field_name, ',' ORDER BY field_name) FILTER (NOT is_valid AND bare <> '') AS invalid
  FROM checked GROUP BY change_id)
SELECT record_key, modification_count, dts_dttmsp, create_ts, modify_ts, modify_id,
  f['RECTYPE'] AS rectype, f['WAYBILL_TAG'] AS waybill_tag, f['DATE']::DATE AS date_r, f['TIME'] AS time_r,
  f['SHIP_NAME'] AS ship_name, f['ORIG_CD'] AS orig_cd, f['HOLD_FLG'] AS hold_flg, f['TRIP_NBR']::INT AS trip_nbr,
  f['CARGO_SER']::BIGINT AS cargo_ser, f['UNIT_QTY']::SMALLINT AS unit_qty, f['BILL_AMT']::DECIMAL(11, 2) AS bill_amt,
  f['ACCT_REF']::DECIMAL(28, 0) AS acct_ref, f['LOAD_TS'][1:26]::TIMESTAMP AS load_ts,
  coalesce(invalid, '') AS invalid_fields
FROM records LEFT JOIN gathered USING (change_id)
