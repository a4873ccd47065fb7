-- Source rows inside the incident and site-visit loads' filters that yield no fact row, with the first failed lookup.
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
dim_incident_type AS (SELECT DISTINCT lower(rtrim(title)) AS k FROM subjectbase),
dim_site_visit_type AS (SELECT form_name FROM visit_form),
incidents AS (
  SELECT i.incidentid,
         EXISTS (SELECT 1 FROM dim_school ds WHERE ds.school_number = (CASE WHEN trim(i.accountnumber) = '' THEN 0 ELSE try_cast(trim(i.accountnumber) AS INTEGER) END)) AS school_hit,
         EXISTS (SELECT 1 FROM subjectbase sb JOIN dim_incident_type t ON t.k = lower(rtrim(sb.title))
                 WHERE sb.subjectid = i.subjectid) AS subject_hit
  FROM incidentbase i
  WHERE CAST(i.createdon AS DATE) BETWEEN DATE '2006-01-01' AND DATE '2020-02-06'
),
reviews AS (
  SELECT r.review_id,
         EXISTS (SELECT 1 FROM dim_school ds WHERE ds.school_number = (CASE WHEN trim(r.school_number) = '' THEN 0 ELSE try_cast(trim(r.school_number) AS INTEGER) END)) AS school_hit,
         EXISTS (SELECT 1 FROM visit_form f JOIN dim_site_visit_type t ON lower(rtrim(t.form_name)) = lower(rtrim(f.form_name))
                 WHERE f.form_id = r.form_id) AS form_hit,
         CAST(r.time_stamp AS DATE) BETWEEN DATE '1900-01-01' AND DATE '2099-12-30' AS date_hit
  FROM site_review r
  WHERE r.submitted = true AND r.form_id = 1 AND r.finalscore IS NOT NULL
    AND CAST(r.time_stamp AS DATE) BETWEEN DATE '2016-01-01' AND DATE '2020-02-06'
)
SELECT 'incidentbase' AS source, incidentid AS source_id,
       CASE WHEN NOT school_hit THEN 'school' ELSE 'subject' END AS reason
FROM incidents WHERE NOT (school_hit AND subject_hit)
UNION ALL
SELECT 'site_review', CAST(review_id AS VARCHAR),
       CASE WHEN NOT school_hit THEN 'school' WHEN NOT form_hit THEN 'form' ELSE 'date' END
FROM reviews WHERE NOT (school_hit AND form_hit AND date_hit)
