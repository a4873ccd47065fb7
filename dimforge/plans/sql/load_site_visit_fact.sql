-- Site-visit fact: submitted, scored reviews of form 1 since 2016.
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
dim_site_visit_type AS (
  SELECT row_number() OVER (ORDER BY form_id) - 1 AS site_visit_type_sk, form_name FROM visit_form
)
SELECT ds.school_sk, t.site_visit_type_sk,
       CAST(year(r.time_stamp) * 10000 + month(r.time_stamp) * 100 + day(r.time_stamp) AS BIGINT) AS site_visit_date_sk,
       coalesce(lower(rtrim(r.results)) = 'passed', false) AS pass_ind, r.finalscore AS score_value
FROM site_review r
JOIN visit_form f ON f.form_id = r.form_id
JOIN dim_school ds ON ds.school_number = (CASE WHEN trim(r.school_number) = '' THEN 0 ELSE try_cast(trim(r.school_number) AS INTEGER) END)
JOIN dim_site_visit_type t ON lower(rtrim(t.form_name)) = lower(rtrim(f.form_name))
WHERE r.submitted = true AND r.form_id = 1 AND r.finalscore IS NOT NULL
  AND CAST(r.time_stamp AS DATE) BETWEEN DATE '2016-01-01' AND DATE '2020-02-06'
