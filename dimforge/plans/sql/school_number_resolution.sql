-- Every raw school-number spelling, its integer value and how many non-test schools carry that value.
WITH raw AS (
  SELECT 'school.number' AS source_column, number AS raw_number FROM school
  UNION ALL SELECT 'incidentbase.accountnumber', accountnumber FROM incidentbase
  UNION ALL SELECT 'site_review.school_number', school_number FROM site_review
),
valued AS (
  SELECT source_column, raw_number, count(*) AS rows,
         CASE WHEN trim(raw_number) = '' THEN 0 ELSE try_cast(trim(raw_number) AS INTEGER) END AS number_value
  FROM raw WHERE raw_number IS NOT NULL GROUP BY 1, 2
),
targets AS (
  SELECT CASE WHEN trim(number) = '' THEN 0 ELSE try_cast(trim(number) AS INTEGER) END AS number_value,
         count(*) AS matches
  FROM school WHERE istestschool = false GROUP BY 1
)
SELECT v.source_column, v.raw_number, v.number_value, coalesce(t.matches, 0) AS matches, v.rows
FROM valued v LEFT JOIN targets t ON v.number_value = t.number_value
