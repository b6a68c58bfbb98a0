SELECT specimen_id, ingested_at,
  coalesce(CASE WHEN isnan(cap_diameter) THEN NULL ELSE cap_diameter END, (SELECT avg(CASE WHEN isnan(cap_diameter) THEN NULL ELSE cap_diameter END) FROM specimens)) AS cap_diameter,
  coalesce(spot_count::DOUBLE, (SELECT avg(spot_count::DOUBLE) FROM specimens)) AS spot_count,
  poisonous
FROM specimens
