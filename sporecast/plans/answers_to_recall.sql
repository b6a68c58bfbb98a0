-- with: asked, release_rows, recalled_answers, grouped_model
SELECT r.request_id, r.client, r.received_at, t.release_id, v.verdict, n.prediction AS newest_prediction
FROM (SELECT DISTINCT request_id, client, received_at FROM predict_requests) r
JOIN request_routing t USING (request_id)
JOIN g_pred g ON g.grp = t.release_id AND g.id = r.request_id AND g.prediction = 'e'
LEFT JOIN g_pred n ON n.grp = (SELECT release_id FROM newest) AND n.id = r.request_id
LEFT JOIN last_verdict v ON v.request_id = r.request_id
WHERE v.verdict = 'p' OR (v.verdict IS NULL AND n.prediction = 'p')
