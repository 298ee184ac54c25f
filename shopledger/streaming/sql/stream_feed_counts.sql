SELECT table_name AS feed_name, chg_at::DATE AS event_date, op, count(DISTINCT change_id) AS event_count,
       count(*) - count(DISTINCT change_id) AS redeliveries,
       count(DISTINCT change_id) FILTER (landed_at > chg_at + INTERVAL 24 HOUR) AS late_events,
       floor(max(epoch(landed_at - chg_at)))::BIGINT AS max_delay_seconds
FROM all_deliveries
GROUP BY ALL
