-- with: specimen_model
SELECT poisonous, (row_number() OVER (ORDER BY ingested_at, specimen_id))::INTEGER AS class_rank
FROM (
  SELECT poisonous, ingested_at, specimen_id,
         row_number() OVER (PARTITION BY poisonous ORDER BY ingested_at, specimen_id) AS rn
  FROM train
) WHERE rn = 1
