-- Market lookup after a first load: one member per folded name of non-test schools, NULL first.
WITH labels AS (
  SELECT lower(rtrim(regionnumber)) AS k, min(regionnumber) AS school_market_name
  FROM school WHERE istestschool = false GROUP BY 1
)
SELECT CAST(row_number() OVER (ORDER BY k NULLS FIRST) - 1 AS BIGINT) AS school_market_sk, school_market_name,
       TIMESTAMP '2020-02-06 00:00:00' AS row_effective_date, TIMESTAMP '2020-02-06 00:00:00' AS row_expiration_date,
       'etl' AS last_update_user, 'FMS' AS src_system_code, CAST(1 AS BIGINT) AS insert_batch_sk,
       CAST(-1 AS BIGINT) AS update_batch_sk
FROM labels
UNION ALL
SELECT -1, 'DEFAULT SCHOOL MARKET', TIMESTAMP '1900-01-01 00:00:00', TIMESTAMP '2999-12-31 00:00:00', 'etl', '', -1, -1
