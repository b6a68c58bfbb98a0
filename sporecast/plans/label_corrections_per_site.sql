SELECT site_id,
  count(*) AS specimens,
  count(*) FILTER (WHERE versions > 1) AS corrected_specimens,
  count(*) FILTER (WHERE labels > 1) AS relabelled_specimens,
  (count(*) FILTER (WHERE labels > 1))::DOUBLE / count(*) AS relabel_share
FROM (
  SELECT site_id, specimen_id, count(DISTINCT ingested_at) AS versions, count(DISTINCT poisonous) AS labels
  FROM specimens GROUP BY site_id, specimen_id
) GROUP BY site_id
