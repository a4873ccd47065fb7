-- Newest capacity calculation per school; ties on the timestamp take the larger value (NULL lowest).
SELECT schoolid, calculationdate, ftecapacity
FROM (
  SELECT *, row_number() OVER (PARTITION BY schoolid
                               ORDER BY calculationdate DESC, ftecapacity DESC NULLS LAST) AS rn
  FROM school_statistic
) WHERE rn = 1
