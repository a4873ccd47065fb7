-- School dimension after a first load: non-test schools with market key and newest capacity.
WITH markets AS (
  SELECT row_number() OVER (ORDER BY k NULLS FIRST) - 1 AS school_market_sk, k
  FROM (SELECT DISTINCT lower(rtrim(regionnumber)) AS k FROM school WHERE istestschool = false)
),
capacity AS (
  SELECT schoolid, ftecapacity FROM (
    SELECT *, row_number() OVER (PARTITION BY schoolid ORDER BY calculationdate DESC, ftecapacity DESC NULLS LAST) AS rn
    FROM school_statistic) WHERE rn = 1
),
dims AS (
  SELECT CAST(row_number() OVER (ORDER BY s.id) - 1 AS BIGINT) AS school_sk,
         (CASE WHEN trim(s.number) = '' THEN 0 ELSE try_cast(trim(s.number) AS INTEGER) END) AS school_number,
         s.name AS school_name, s.id AS fms_school_id, CAST(m.school_market_sk AS BIGINT) AS school_market_sk,
         CAST(s.opened AS DATE) AS opening_date, CAST(coalesce(c.ftecapacity, 0) AS DECIMAL(6,2)) AS capacity,
         s.region AS state_code, s.postalcode AS zip_code,
         TIMESTAMP '1900-01-01 00:00:00' AS row_effective_date, TIMESTAMP '2999-12-31 00:00:00' AS row_expiration_date,
         'etl' AS last_update_user, 'FMS' AS src_system_code, CAST(1 AS BIGINT) AS insert_batch_sk,
         CAST(-1 AS BIGINT) AS update_batch_sk
  FROM school s JOIN markets m ON lower(rtrim(s.regionnumber)) = m.k LEFT JOIN capacity c ON c.schoolid = s.id
  WHERE s.istestschool = false
)
SELECT * FROM dims
UNION ALL
SELECT -1, -1, 'DEFAULT_SCHOOL', -1, -1, NULL, 0.00, '', '', TIMESTAMP '1900-01-01 00:00:00',
       TIMESTAMP '2999-12-31 00:00:00', 'etl', '', -1, -1
