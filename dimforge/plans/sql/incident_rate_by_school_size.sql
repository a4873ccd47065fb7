-- Incidents per 1,000 place-days, counted day by day: every school on every day with the capacity calculated last.
WITH schools AS (
  SELECT id, CAST(opened AS DATE) AS opened,
         CASE WHEN trim(number) = '' THEN 0 ELSE try_cast(trim(number) AS INTEGER) END AS school_number
  FROM school WHERE istestschool = false AND regionnumber IS NOT NULL
),
calculated AS (
  SELECT schoolid AS id, calculationdate, CAST(calculationdate AS DATE) AS day, coalesce(ftecapacity, 0) AS capacity
  FROM school_statistic
  QUALIFY row_number() OVER (PARTITION BY schoolid, CAST(calculationdate AS DATE)
                             ORDER BY calculationdate DESC, ftecapacity DESC NULLS LAST) = 1
),
known AS (
  SELECT id, CASE WHEN day = min(day) OVER (PARTITION BY id) THEN DATE '1900-01-01' ELSE day END AS since, capacity FROM calculated
),
days AS (
  SELECT s.id, s.school_number, CAST(d.day AS DATE) AS day
  FROM schools s, generate_series(TIMESTAMP '2006-01-01', TIMESTAMP '2020-02-06', INTERVAL 1 DAY) AS d(day)
  WHERE s.opened IS NULL OR d.day >= s.opened
),
cases AS (
  SELECT CASE WHEN trim(i.accountnumber) = '' THEN 0 ELSE try_cast(trim(i.accountnumber) AS INTEGER) END AS school_number,
         CAST(i.createdon AS DATE) AS day, count(*) AS n
  FROM incidentbase i SEMI JOIN subjectbase USING (subjectid) GROUP BY ALL
),
sized AS (
  SELECT d.*, coalesce(k.capacity, 0) AS capacity FROM days d ASOF LEFT JOIN known k ON d.id = k.id AND d.day >= k.since
)
SELECT CAST(year(s.day) AS INTEGER) AS year, CAST(floor(s.capacity / 50) * 50 AS INTEGER) AS size_band, count(*) AS school_days,
       CAST(sum(s.capacity) AS DECIMAL(18,2)) AS place_days, CAST(coalesce(sum(c.n), 0) AS BIGINT) AS incidents,
       CASE WHEN sum(s.capacity) <> 0 THEN 1000 * coalesce(sum(c.n), 0) / CAST(sum(s.capacity) AS DOUBLE) END AS incidents_per_1000_place_days
FROM sized s LEFT JOIN cases c USING (school_number, day)
GROUP BY 1, 2
