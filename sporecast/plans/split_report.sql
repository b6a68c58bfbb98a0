-- with: specimen_model
SELECT (SELECT count(*) FROM train) AS train_rows,
       (SELECT count(*) FROM test) AS test_rows,
       (SELECT count(DISTINCT specimen_id) FROM unseen) AS dropped_test_rows,
       (SELECT count(*) FROM kept) AS kept_test_rows
