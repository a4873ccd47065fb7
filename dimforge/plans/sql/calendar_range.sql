-- Calendar attributes (Sunday-first weeks) of every day with a child event.
WITH d AS (SELECT DISTINCT CAST(dateofoccurrence AS DATE) AS d FROM child_event WHERE dateofoccurrence IS NOT NULL)
SELECT year(d) * 10000 + month(d) * 100 + day(d) AS date_sk,
       d AS date_value,
       dayofweek(d) + 1 AS day_of_week,
       (dayofyear(d) + dayofweek(date_trunc('year', d)) - 1) // 7 + 1 AS week_of_year,
       (day(d) + dayofweek(date_trunc('month', d)) - 1) // 7 + 1 AS week_of_month,
       CASE WHEN day(d) IN (1, 21, 31) THEN 'st' WHEN day(d) IN (2, 22) THEN 'nd'
            WHEN day(d) IN (3, 23) THEN 'rd' ELSE 'th' END AS day_of_month_suffix,
       dayofweek(d) BETWEEN 1 AND 5 AS weekday_ind,
       (month(d) = 1 AND day(d) = 1) OR (month(d) = 7 AND day(d) = 4) OR (month(d) = 12 AND day(d) = 25)
         AS holiday_ind
FROM d
