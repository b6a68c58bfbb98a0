-- with: specimen_model
SELECT specimen_id, poisonous AS prediction FROM (
  SELECT *, row_number() OVER (PARTITION BY specimen_id ORDER BY score DESC, poisonous ASC) AS rn FROM (
    SELECT t.specimen_id, l.poisonous, any_value(p.log_prior) + sum(l.log_prob) AS score
    FROM test_long t
    JOIN lik l ON l.feature = t.feature AND l.value = t.value
    JOIN priors p ON p.poisonous = l.poisonous
    WHERE t.feature IN ('odor', 'spore_print_color', 'cap_color', 'habitat')
      AND t.specimen_id NOT IN (SELECT specimen_id FROM unseen WHERE feature IN ('odor', 'spore_print_color', 'cap_color', 'habitat'))
    GROUP BY t.specimen_id, l.poisonous
  )
) WHERE rn = 1
