-- Capacity of each school over time: a row starts where the day's newest calculation gives another value than before.
WITH schools AS (
  SELECT id FROM school WHERE istestschool = false AND regionnumber IS NOT NULL
),
daily AS (
  SELECT schoolid AS id, CAST(calculationdate AS DATE) AS day, coalesce(ftecapacity, 0) AS capacity
  FROM school_statistic
  QUALIFY row_number() OVER (PARTITION BY schoolid, CAST(calculationdate AS DATE)
                             ORDER BY calculationdate DESC, ftecapacity DESC NULLS LAST) = 1
),
marked AS (
  SELECT *, lag(capacity) OVER (PARTITION BY id ORDER BY day) AS before FROM daily
),
starts AS (
  SELECT id, CASE WHEN before IS NULL THEN DATE '1900-01-01' ELSE day END AS day, capacity
  FROM marked WHERE before IS NULL OR before <> capacity
  UNION ALL
  SELECT id, DATE '1900-01-01', 0 FROM schools WHERE id NOT IN (SELECT schoolid FROM school_statistic)
)
SELECT id AS fms_school_id, day AS row_effective_date,
       CAST(coalesce(lead(day) OVER (PARTITION BY id ORDER BY day) - 1, DATE '2999-12-31') AS DATE) AS row_expiration_date,
       CAST(capacity AS DECIMAL(6,2)) AS capacity
FROM starts SEMI JOIN schools USING (id)
