SELECT specimen_id, ingested_at,
  coalesce(CASE WHEN isnan(cap_diameter) THEN NULL ELSE cap_diameter END, (SELECT quantile_cont(CASE WHEN isnan(cap_diameter) THEN NULL ELSE cap_diameter END, 0.5) FROM specimens)) AS cap_diameter,
  coalesce(spot_count::DOUBLE, (SELECT quantile_cont(spot_count::DOUBLE, 0.5) FROM specimens)) AS spot_count,
  poisonous
FROM specimens
