WITH cohorts AS (
    SELECT license_plate, date_trunc('quarter', min(day))::DATE AS cohort_start,
        count(*) OVER (PARTITION BY date_trunc('quarter', min(day))) AS cohort_plates
    FROM dated GROUP BY license_plate
)
SELECT cohort_start,
    (4 * (year(day) - year(cohort_start)) + quarter(day) - quarter(cohort_start))::INT AS quarters_later,
    count(DISTINCT license_plate) AS plates, cohort_plates, plates / cohort_plates AS share
FROM dated JOIN cohorts USING (license_plate)
GROUP BY cohort_start, quarters_later, cohort_plates
