-- Franchise employee dimension after a first load, with person and school keys.
WITH markets AS (
  SELECT row_number() OVER (ORDER BY k NULLS FIRST) - 1 AS school_market_sk, k
  FROM (SELECT DISTINCT lower(rtrim(regionnumber)) AS k FROM school WHERE istestschool = false)
),
capacity AS (
  SELECT schoolid, ftecapacity FROM (
    SELECT *, row_number() OVER (PARTITION BY schoolid ORDER BY calculationdate DESC, ftecapacity DESC NULLS LAST) AS rn
    FROM school_statistic) WHERE rn = 1
),
dim_school AS (
  SELECT row_number() OVER (ORDER BY s.id) - 1 AS school_sk, (CASE WHEN trim(s.number) = '' THEN 0 ELSE try_cast(trim(s.number) AS INTEGER) END) AS school_number, s.id AS fms_school_id,
         m.school_market_sk, CAST(coalesce(c.ftecapacity, 0) AS DECIMAL(6,2)) AS capacity
  FROM school s JOIN markets m ON lower(rtrim(s.regionnumber)) = m.k LEFT JOIN capacity c ON c.schoolid = s.id
  WHERE s.istestschool = false
),
dim_person AS (
  SELECT row_number() OVER (ORDER BY id, givenname NULLS FIRST, familyname NULLS FIRST,
                                     CAST(CAST(birthdate AS DATE) AS TIMESTAMP) NULLS FIRST) - 1 AS person_sk,
         id AS fms_person_id
  FROM person
),
school_numbers AS (SELECT id AS schoolid, (CASE WHEN trim(number) = '' THEN 0 ELSE try_cast(trim(number) AS INTEGER) END) AS school_number FROM school),
dims AS (
  SELECT CAST(row_number() OVER (ORDER BY e.id, p.person_sk, ds.school_sk, e.jobtitle NULLS FIRST) - 1 AS BIGINT)
           AS franchise_employee_sk,
         CAST(p.person_sk AS BIGINT) AS person_sk, CAST(ds.school_sk AS BIGINT) AS school_sk, e.id AS fms_employee_id,
         e.jobtitle AS job_title, DATE '1900-01-01' AS row_effective_date, DATE '2999-12-31' AS row_expiration_date,
         'etl' AS last_update_user, 'FMS' AS src_system_code, CAST(1 AS BIGINT) AS insert_batch_sk,
         CAST(-1 AS BIGINT) AS update_batch_sk
  FROM employee e JOIN dim_person p ON p.fms_person_id = e.id JOIN school_numbers n ON n.schoolid = e.schoolid
  JOIN dim_school ds ON ds.school_number = n.school_number
)
SELECT * FROM dims
UNION ALL
SELECT -1, -1, -1, -1, 'DEFAULT FRANCHISE EMPLOYEE', DATE '1900-01-01', DATE '2999-12-31', 'etl', '', -1, -1
