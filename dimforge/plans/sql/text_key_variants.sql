-- Raw spellings that fold into one lookup label (lower case, trailing blanks removed).
WITH raw AS (
  SELECT 'school.regionnumber' AS source_column, regionnumber AS raw FROM school WHERE istestschool = false
  UNION ALL SELECT 'employee_event.type', type FROM employee_event
  UNION ALL SELECT 'child_event.type', type FROM child_event
  UNION ALL SELECT 'subjectbase.title', title FROM subjectbase
)
SELECT source_column, lower(rtrim(raw)) AS label_key, count(DISTINCT raw) AS spellings,
       min(raw) AS stored_label, count(*) AS rows
FROM raw WHERE raw IS NOT NULL
GROUP BY 1, 2 HAVING count(DISTINCT raw) >= 2
