-- with: specimen_model
SELECT l.specimen_id, l.site_id, l.poisonous, l.prediction, m.margin
FROM labelled l
JOIN (SELECT specimen_id, max(score) - min(score) AS margin FROM scores GROUP BY specimen_id) m USING (specimen_id)
WHERE l.prediction <> l.poisonous
