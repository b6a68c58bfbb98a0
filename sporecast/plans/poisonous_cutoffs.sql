-- with: specimen_model
, margins AS (
  SELECT k.poisonous, round(sum(CASE s.poisonous WHEN 'p' THEN score ELSE -score END), 6) AS margin
  FROM scores s JOIN kept k USING (specimen_id) GROUP BY specimen_id, k.poisonous
),
totals AS (
  SELECT count(*) FILTER (WHERE poisonous = 'p') AS p, count(*) FILTER (WHERE poisonous = 'e') AS e FROM margins
),
cutoffs AS (
  SELECT t.margin AS cutoff, count(*) FILTER (WHERE m.poisonous = 'p' AND m.margin < t.margin) AS missed,
         count(*) FILTER (WHERE m.poisonous = 'e' AND m.margin >= t.margin) AS false_alarms
  FROM (SELECT DISTINCT margin FROM margins) t, margins m GROUP BY t.margin
)
SELECT rate::INT AS misses_per_1000, max(cutoff) AS cutoff, any_value(p) AS poisonous_rows, any_value(e) AS edible_rows,
  max(missed) AS missed, min(false_alarms) AS false_alarms
FROM (VALUES (0), (1), (10), (50)) r(rate), totals, cutoffs WHERE missed * 1000 <= rate * p GROUP BY rate
