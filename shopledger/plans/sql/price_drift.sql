SELECT product_id, price AS list_price, count(*) AS item_count, count(DISTINCT unit_price) AS distinct_prices,
       min(unit_price) AS min_price, max(unit_price) AS max_price,
       count(*) FILTER (unit_price < price) AS below_list, count(*) FILTER (unit_price > price) AS above_list,
       coalesce(sum(quantity * (unit_price::DECIMAL(38, 2) - price)), 0) AS revenue_gap
FROM current_items JOIN products p ON p.id = product_id
WHERE unit_price IS NOT NULL AND price IS NOT NULL
GROUP BY product_id, price
