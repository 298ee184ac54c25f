WITH journeys AS (
    SELECT date_trunc('month', f.valid_from)::DATE AS start_month, f.payment_method, list(v.status) AS statuses,
           epoch(min(v.valid_from) FILTER (v.status = 'delivered') - f.valid_from) / 3600 AS lead_time
    FROM first_orders f JOIN order_versions v USING (entity_id)
    GROUP BY entity_id, f.valid_from, f.payment_method
)
SELECT start_month, payment_method, count(*) AS created,
       count(*) FILTER (list_contains(statuses, 'paid')) AS paid,
       count(*) FILTER (list_contains(statuses, 'shipped')) AS shipped,
       count(*) FILTER (list_contains(statuses, 'delivered')) AS delivered,
       count(*) FILTER (list_contains(statuses, 'cancelled')) AS cancelled,
       quantile_cont(lead_time, 0.5) AS median_hours, quantile_cont(lead_time, 0.9) AS p90_hours
FROM journeys
GROUP BY ALL
