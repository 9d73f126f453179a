(SELECT *,
        CASE
          WHEN regexp_full_match(d, '(0?[1-9]|1[0-2])/(0?[1-9]|[12][0-9]|3[01]| [1-9])/[0-9]{4}')
               AND CAST(split_part(d, '/', 3) AS INT) >= 1
            THEN TRY_CAST(printf('%04d-%02d-%02d', CAST(split_part(d, '/', 3) AS INT),
                                 CAST(split_part(d, '/', 1) AS INT), CAST(trim(split_part(d, '/', 2)) AS INT)) AS DATE)
        END AS f_mdy_slash,
        CASE
          WHEN regexp_full_match(d, '[0-9]{4}-(0?[1-9]|1[0-2])-(0?[1-9]|[12][0-9]|3[01]| [1-9])')
               AND CAST(split_part(d, '-', 1) AS INT) >= 1
            THEN TRY_CAST(printf('%04d-%02d-%02d', CAST(split_part(d, '-', 1) AS INT),
                                 CAST(split_part(d, '-', 2) AS INT), CAST(trim(split_part(d, '-', 3)) AS INT)) AS DATE)
        END AS f_ymd,
        CASE
          WHEN regexp_full_match(d, '(0?[1-9]|1[0-2])-(0?[1-9]|[12][0-9]|3[01]| [1-9])-[0-9]{4}')
               AND CAST(split_part(d, '-', 3) AS INT) >= 1
            THEN TRY_CAST(printf('%04d-%02d-%02d', CAST(split_part(d, '-', 3) AS INT),
                                 CAST(split_part(d, '-', 1) AS INT), CAST(trim(split_part(d, '-', 2)) AS INT)) AS DATE)
        END AS f_mdy_dash,
        CASE
          WHEN regexp_full_match(d, '(0?[1-9]|1[0-2])/(0?[1-9]|[12][0-9]|3[01]| [1-9])/[0-9]{2}')
            THEN TRY_CAST(printf('%04d-%02d-%02d',
                                 CAST(split_part(d, '/', 3) AS INT) + CASE WHEN CAST(split_part(d, '/', 3) AS INT) >= 69 THEN 1900 ELSE 2000 END,
                                 CAST(split_part(d, '/', 1) AS INT), CAST(trim(split_part(d, '/', 2)) AS INT)) AS DATE)
        END AS f_mdy_short
   FROM {STRIPPED})
