-- Earliest transition of each child into each program, by date then version.
SELECT childid, nextprimaryprogram, actualtransitiondate, version
FROM (
  SELECT *, row_number() OVER (PARTITION BY childid, nextprimaryprogram
                               ORDER BY actualtransitiondate, version) AS rn
  FROM program_transition
) WHERE rn = 1
