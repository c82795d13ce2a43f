SELECT athlete_id, row_id, local_date, weight, median(weight) OVER around AS median_weight,
       count(*) OVER around AS neighbours
FROM weighings WHERE local_date IS NOT NULL AND weight IS NOT NULL
WINDOW around AS (
    PARTITION BY athlete_id ORDER BY local_date
    RANGE BETWEEN INTERVAL 14 DAYS PRECEDING AND INTERVAL 14 DAYS FOLLOWING
)
QUALIFY neighbours >= 3 AND 5 * abs(weight - median_weight) > median_weight
