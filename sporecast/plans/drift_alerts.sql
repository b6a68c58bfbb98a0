-- with: specimen_model, request_values
, trained AS (
  SELECT replace(feature, '_', '-') AS feature, value, count(*) / (SELECT count(*) FROM train) AS t FROM train_long GROUP BY feature, value
),
weekly AS (SELECT week, feature, value, count(*) AS n FROM request_values GROUP BY week, feature, value),
totals AS (SELECT week, feature, sum(n)::BIGINT AS requests FROM weekly GROUP BY week, feature),
pairs AS (  -- every week with every value seen in training or in that week
  SELECT week, feature, value FROM totals JOIN trained USING (feature) UNION SELECT week, feature, value FROM weekly
),
shares AS (
  SELECT week, feature, requests, value, coalesce(n, 0) / requests AS q, t
  FROM pairs JOIN totals USING (week, feature) LEFT JOIN weekly USING (week, feature, value) LEFT JOIN trained USING (feature, value)
),
drift AS (
  SELECT week, feature, requests, coalesce(sum(q) FILTER (WHERE t IS NULL), 0) AS unseen_share, sum(abs(coalesce(t, 0) - q)) / 2 AS distance
  FROM shares GROUP BY week, feature, requests
)
SELECT * FROM drift WHERE unseen_share > 0.0025 OR distance > 0.05
