-- with: specimen_model
SELECT specimen_id, poisonous AS prediction FROM (
  SELECT *, row_number() OVER (PARTITION BY specimen_id ORDER BY score DESC, poisonous ASC) AS rn FROM (
    SELECT t.specimen_id, c.poisonous, any_value(pr.log_prior) + coalesce(sum(l.log_prob), 0) AS score
    FROM test t
    CROSS JOIN class_n c
    JOIN priors pr ON pr.poisonous = c.poisonous
    LEFT JOIN test_long tl ON tl.specimen_id = t.specimen_id
    LEFT JOIN lik l ON l.poisonous = c.poisonous AND l.feature = tl.feature AND l.value = tl.value
    GROUP BY t.specimen_id, c.poisonous
  )
) WHERE rn = 1
