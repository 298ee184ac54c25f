WITH checks AS (
    SELECT unnest(['city', 'gender', 'age', 'registration_date']) AS rule_name,
           unnest([city IN ('Tallinn', 'Tartu', 'Narva', 'Pärnu', 'Viljandi', 'Võru', 'Kuressaare', 'Jõhvi'),
                   gender IN ('M', 'W', 'not defined'),
                   age BETWEEN 18 AND 80,
                   year(registration_date) BETWEEN 2020 AND 2025]) AS allowed, id
    FROM (SELECT 1) LEFT JOIN user_versions ON true
    UNION ALL
    SELECT unnest(['order_date', 'shipping_city', 'status', 'payment_method']),
           unnest([year(order_date) BETWEEN 2020 AND 2025,
                   shipping_city IN ('Tallinn', 'Tartu', 'Narva', 'Pärnu', 'Jõhvi'),
                   status IN ('pending', 'paid', 'shipped', 'delivered', 'cancelled'),
                   payment_method IN ('card', 'bank_transfer', 'cash_on_delivery')]), id
    FROM (SELECT 1) LEFT JOIN order_versions ON true
    UNION ALL
    SELECT 'quantity', quantity BETWEEN 1 AND 5, id FROM (SELECT 1) LEFT JOIN item_versions ON true
)
SELECT rule_name, count(id) AS checked, count(id) - count(allowed) AS missing, count(id) FILTER (NOT allowed) AS failed
FROM checks
GROUP BY rule_name
