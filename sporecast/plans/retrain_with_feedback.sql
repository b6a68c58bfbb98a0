-- with: specimen_model, asked, feedback_rows, grouped_model
, trained AS (SELECT grp, sum(n_c)::BIGINT AS train_rows FROM g_class GROUP BY grp),
tested AS (SELECT grp, count(DISTINCT id) AS test_rows FROM g_test GROUP BY grp),
right_ones AS (
  SELECT grp, count(*) AS kept, count(*) FILTER (WHERE verdict = prediction) AS correct
  FROM g_pred JOIN last_verdict ON request_id = id GROUP BY grp
)
SELECT grp AS training_set, train_rows, coalesce(test_rows, 0) AS test_rows, coalesce(kept, 0) AS kept_test_rows,
  coalesce(correct::DOUBLE / nullif(kept, 0), 0) AS accuracy
FROM trained LEFT JOIN tested USING (grp) LEFT JOIN right_ones USING (grp)
