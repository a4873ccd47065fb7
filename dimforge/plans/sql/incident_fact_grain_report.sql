-- Candidate incident fact rows per grain key.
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
dim_incident_type AS (
  SELECT row_number() OVER (ORDER BY k) - 1 AS incident_type_sk, k
  FROM (SELECT DISTINCT lower(rtrim(title)) AS k FROM subjectbase)
),
base AS (
  SELECT ds.school_sk, t.incident_type_sk, i.createdon AS incident_date, i.description AS incident_desc
  FROM incidentbase i
  JOIN dim_school ds ON ds.school_number = (CASE WHEN trim(i.accountnumber) = '' THEN 0 ELSE try_cast(trim(i.accountnumber) AS INTEGER) END)
  JOIN subjectbase sb ON sb.subjectid = i.subjectid
  JOIN dim_incident_type t ON t.k = lower(rtrim(sb.title))
  WHERE CAST(i.createdon AS DATE) BETWEEN DATE '2006-01-01' AND DATE '2020-02-06'
),
grains AS (SELECT school_sk, incident_type_sk, incident_date, count(*) AS row_count FROM base GROUP BY 1, 2, 3)
SELECT * FROM grains
