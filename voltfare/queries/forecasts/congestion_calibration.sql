-- uses: persistence_tariffs
WITH banded AS (
    SELECT least(1 + floor(10 * congestion_probability), 10)::INTEGER AS band, congestion_probability AS p,
           (target_utilization_rate > 0.8)::INTEGER AS outcome
    FROM persistence_tariffs
)
SELECT band, count(p) AS zone_hours, count(*) FILTER (outcome = 1) AS congested_hours, avg(p) AS mean_probability,
       avg(outcome) AS observed_rate, avg(pow(p - outcome, 2)) AS brier_score
FROM (SELECT unnest(generate_series(1, 10))::INTEGER AS band) LEFT JOIN banded USING (band)
GROUP BY band
