-- with: specimen_model
SELECT specimen_id, poisonous FROM kept
