-- with: specimen_model
SELECT t.specimen_id, t.poisonous, p.prediction FROM test t LEFT JOIN pred p USING (specimen_id)
