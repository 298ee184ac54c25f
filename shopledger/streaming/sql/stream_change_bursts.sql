WITH marked AS (
    SELECT *, chg_at > lag(chg_at) OVER (PARTITION BY entity_id ORDER BY chg_at) + INTERVAL 6 HOUR AS opens
    FROM user_events WHERE op = 'change' AND landed_at <= chg_at + INTERVAL 7 DAY
),
numbered AS (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY entity_id ORDER BY chg_at) AS burst FROM marked)
SELECT entity_id, min(chg_at) AS first_at, max(chg_at) AS last_at, count(*) AS changes, count(email) AS email_changes
FROM numbered
GROUP BY entity_id, burst
HAVING count(*) > 1
