-- The requests that each model release answered.
g_test AS (SELECT r.release_id AS grp, a.request_id AS id, a.feature, a.value FROM asked_long a JOIN request_routing r USING (request_id))
