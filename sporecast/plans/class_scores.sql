-- with: specimen_model
SELECT specimen_id, poisonous, score FROM scores
