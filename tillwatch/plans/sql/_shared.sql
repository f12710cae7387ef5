WITH sides AS (
    SELECT 1 AS train_label, * FROM train_transaction
    UNION ALL BY NAME
    SELECT 0 AS train_label, * FROM test_transaction
),
identity_rows AS (
    SELECT 1 AS train_label, * FROM train_identity
    UNION ALL BY NAME
    SELECT 0 AS train_label, * FROM test_identity
),
-- Every transaction with the values that follow from its own row.
payments AS (
    SELECT *,
        TIMESTAMP '2017-11-30' + to_seconds(transactiondt) AS paid_at,
        ((year(paid_at) - 2017) * 12 + month(paid_at))::INT AS dt_m,
        transactiondt / 86400 AS day,
        floor(day - coalesce(d1, -1))::BIGINT AS anchor_day,
        (('0x' || md5('2019:' || transactionid)[:8])::BIGINT % 10000)::INT AS split_bucket,
        ('0x' || md5('2020:' || transactionid)[:8])::BIGINT % 10000 < 1000 AS sampled
    FROM sides
),
labelled AS (SELECT * FROM payments WHERE train_label = 1),
joined AS (
    SELECT * FROM payments
    LEFT JOIN (SELECT DISTINCT * FROM identity_rows) USING (train_label, transactionid)
),
-- One row per transaction and model input, with the input as a number or as text.
input_cells AS (
    SELECT train_label, dt_m, isfraud, column_name, num, NULL::VARCHAR AS txt
    FROM joined UNPIVOT INCLUDE NULLS (num FOR column_name IN (
        transactionamt, card1, card2, card3, card5, addr1, addr2, dist1, dist2, c1, c2, c3, c4,
        c5, c6, c7, c8, c9, c10, c11, c12, c13, c14, d1, d2, d3, d4, d5, d6, d7, d8, d9, d10,
        d11, d12, d13, d14, d15, v1, v3, v4, v6, v8, v11, v13, v14, v17, v20, v23, v26, v27,
        v30, v36, v37, v40, v41, v44, v47, v48, v54, v56, v59, v62, v65, v67, v68, v70, v76,
        v78, v80, v82, v86, v88, v89, v91, v107, v108, v111, v115, v117, v120, v121, v123, v124,
        v127, v129, v130, v136, v138, v139, v142, v147, v156, v160, v162, v165, v166, v169,
        v171, v173, v175, v176, v178, v180, v182, v185, v187, v188, v198, v203, v205, v207,
        v209, v210, v215, v218, v220, v221, v223, v224, v226, v228, v229, v234, v235, v238,
        v240, v250, v252, v253, v257, v258, v260, v261, v264, v266, v267, v271, v274, v277,
        v281, v283, v284, v285, v286, v289, v291, v294, v296, v297, v301, v303, v305, v307,
        v309, v310, v314, v320, id_01, id_02, id_03, id_04, id_05, id_06, id_07, id_08, id_09,
        id_10, id_11, id_13, id_14, id_17, id_18, id_19, id_20, id_21, id_22, id_24, id_25,
        id_26, id_32
    ))
    UNION ALL
    SELECT train_label, dt_m, isfraud, column_name, NULL, txt
    FROM joined UNPIVOT INCLUDE NULLS (txt FOR column_name IN (
        productcd, card4, card6, p_emaildomain, r_emaildomain, m1, m2, m3, m4, m5, m6, m7, m8,
        m9, id_12, id_15, id_16, id_23, id_27, id_28, id_29, id_30, id_31, id_33, id_34, id_35,
        id_36, id_37, id_38, devicetype, deviceinfo
    ))
),
entity_nodes AS (
    SELECT card1, addr1, anchor_day,
        row_number() OVER (ORDER BY card1, addr1, anchor_day) AS node,
        min(transactionid) AS first_id,
        count(*) AS row_count,
        count(*) FILTER (isfraud = 1) AS fraud_count,
        min(transactionid) FILTER (isfraud = 1) AS first_fraud_id,
        list(DISTINCT id_02) FILTER (id_02 IS NOT NULL) AS devices
    FROM joined GROUP BY card1, addr1, anchor_day
),
entity_links AS (
    WITH uses AS (SELECT node, unnest(devices) AS device FROM entity_nodes)
    SELECT DISTINCT a.node AS src, b.node AS dst FROM uses a JOIN uses b USING (device)
),
-- The lines of both kinds of file, with their fields; those are null for broken quoting.
csv_records AS (
    SELECT *,
        CASE WHEN regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",]*),)+') THEN [
            CASE WHEN f LIKE '"%' THEN replace(f[2:-2], '""', '"') ELSE f END
            FOR f IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1)
        ] END AS fields,
        first(line_text) OVER (PARTITION BY kind, file_name ORDER BY line_no, line_text) AS header
    FROM (
        SELECT 'transaction' AS kind, * FROM transaction_lines
        UNION ALL BY NAME
        SELECT 'identity' AS kind, * FROM identity_lines
    )
),
csv_values AS (
    SELECT *,
        [nullif(f, '') FOR f IN fields] AS texts,
        [
            CASE WHEN regexp_full_match(f, ' *[+-]?[0-9]+ *') THEN try_cast(f AS BIGINT) END
            FOR f IN fields
        ] AS integers,
        [
            CASE WHEN regexp_full_match(f, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
                AND isfinite(try_cast(f AS DOUBLE)) THEN try_cast(f AS DOUBLE) END
            FOR f IN fields
        ] AS doubles
    FROM csv_records
),
v_cells AS (
    SELECT transactionid, name[2:]::INT AS v_number, value,
        len([s FOR s IN [1, 12, 35, 53, 75, 95, 138, 167, 217, 279, 322] IF s <= name[2:]::INT]) AS block
    FROM train_transaction UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS('^v[0-9]+$')))
),
v_pairs AS (
    SELECT a.v_number AS v_a, b.v_number AS v_b,
        count(a.value + b.value) AS pair_rows,
        nullif(corr(a.value, b.value), 'NaN') AS correlation
    FROM v_cells a JOIN v_cells b USING (transactionid, block)
    WHERE a.v_number < b.v_number GROUP BY ALL
),
latest_deliveries AS (
    SELECT * FROM transaction_feed
    QUALIFY row_number() OVER (PARTITION BY transactionid ORDER BY arrived_at DESC, delivery_id DESC) = 1
),
vocabularies AS (
    SELECT column_name, txt AS category, count(*) AS row_count,
        count(*) / (SELECT count(*) FROM sides) AS share,
        row_number() OVER (PARTITION BY column_name ORDER BY txt IS NULL, count(*) DESC, txt) - 1 AS code
    FROM joined UNPIVOT INCLUDE NULLS (txt FOR column_name IN (
        productcd, card4, card6, p_emaildomain, r_emaildomain, m1, m2, m3, m4, m5, m6, m7, m8,
        m9, id_12, id_15, id_16, id_23, id_27, id_28, id_29, id_30, id_31, id_33, id_34, id_35,
        id_36, id_37, id_38, devicetype, deviceinfo
    ))
    GROUP BY column_name, txt
),
coded AS (
    SELECT train_label, transactionid, map(list(cell.column_name), list(code)) AS codes
    FROM joined UNPIVOT INCLUDE NULLS (txt FOR column_name IN (
        productcd, card4, card6, p_emaildomain, r_emaildomain, m1, m2, m3, m4, m5, m6, m7, m8,
        m9, id_12, id_15, id_16, id_23, id_27, id_28, id_29, id_30, id_31, id_33, id_34, id_35,
        id_36, id_37, id_38, devicetype, deviceinfo
    )) cell
    JOIN vocabularies v ON v.column_name = cell.column_name AND v.category IS NOT DISTINCT FROM txt
    GROUP BY ALL
),
train_domains AS (
    SELECT p_emaildomain, row_number() OVER (ORDER BY count(*) DESC, p_emaildomain) - 1 AS code
    FROM train_transaction WHERE p_emaildomain IS NOT NULL GROUP BY p_emaildomain
),
train_cards AS (
    SELECT card1,
        count(*) / (SELECT count(*) FROM train_transaction) AS share,
        count(DISTINCT addr1) AS regions,
        avg(nullif(transactionamt, -1)) AS mean,
        stddev_samp(nullif(transactionamt, -1)) AS std
    FROM train_transaction GROUP BY card1
),
train_pairs AS (
    SELECT card1, addr1,
        count(*) / (SELECT count(*) FROM train_transaction) AS share,
        row_number() OVER (ORDER BY count(*) DESC, card1 NULLS FIRST, addr1 NULLS FIRST) - 1 AS code
    FROM train_transaction GROUP BY card1, addr1
)
