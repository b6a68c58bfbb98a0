SELECT site_id, CAST(date_trunc('month', timezone('UTC', observed_at)) AS DATE) AS month, count(DISTINCT specimen_id)::DOUBLE AS approx_specimens FROM specimens GROUP BY 1, 2
