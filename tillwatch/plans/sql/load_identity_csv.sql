WITH headers AS (
    SELECT DISTINCT file_name, [replace(lower(name), '-', '_') FOR name IN fields] AS names
    FROM csv_records WHERE kind = 'identity' AND line_text = header
)
SELECT file_name,
    integers[list_position(names, 'transactionid')] AS transactionid,
    doubles[list_position(names, 'id_01')] AS id_01,
    doubles[list_position(names, 'id_02')] AS id_02,
    doubles[list_position(names, 'id_03')] AS id_03,
    doubles[list_position(names, 'id_04')] AS id_04,
    doubles[list_position(names, 'id_05')] AS id_05,
    doubles[list_position(names, 'id_06')] AS id_06,
    doubles[list_position(names, 'id_07')] AS id_07,
    doubles[list_position(names, 'id_08')] AS id_08,
    doubles[list_position(names, 'id_09')] AS id_09,
    doubles[list_position(names, 'id_10')] AS id_10,
    doubles[list_position(names, 'id_11')] AS id_11,
    texts[list_position(names, 'id_12')] AS id_12,
    doubles[list_position(names, 'id_13')] AS id_13,
    doubles[list_position(names, 'id_14')] AS id_14,
    texts[list_position(names, 'id_15')] AS id_15,
    texts[list_position(names, 'id_16')] AS id_16,
    doubles[list_position(names, 'id_17')] AS id_17,
    doubles[list_position(names, 'id_18')] AS id_18,
    doubles[list_position(names, 'id_19')] AS id_19,
    doubles[list_position(names, 'id_20')] AS id_20,
    doubles[list_position(names, 'id_21')] AS id_21,
    doubles[list_position(names, 'id_22')] AS id_22,
    texts[list_position(names, 'id_23')] AS id_23,
    doubles[list_position(names, 'id_24')] AS id_24,
    doubles[list_position(names, 'id_25')] AS id_25,
    doubles[list_position(names, 'id_26')] AS id_26,
    texts[list_position(names, 'id_27')] AS id_27,
    texts[list_position(names, 'id_28')] AS id_28,
    texts[list_position(names, 'id_29')] AS id_29,
    texts[list_position(names, 'id_30')] AS id_30,
    texts[list_position(names, 'id_31')] AS id_31,
    doubles[list_position(names, 'id_32')] AS id_32,
    texts[list_position(names, 'id_33')] AS id_33,
    texts[list_position(names, 'id_34')] AS id_34,
    texts[list_position(names, 'id_35')] AS id_35,
    texts[list_position(names, 'id_36')] AS id_36,
    texts[list_position(names, 'id_37')] AS id_37,
    texts[list_position(names, 'id_38')] AS id_38,
    texts[list_position(names, 'devicetype')] AS devicetype,
    texts[list_position(names, 'deviceinfo')] AS deviceinfo
FROM csv_values JOIN headers USING (file_name)
WHERE kind = 'identity' AND line_text NOT IN ('', header) AND len(fields) = len(names)
    AND transactionid IS NOT NULL
