SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY specimen_id ORDER BY ingested_at DESC) AS rn FROM specimens
) WHERE rn = 1
