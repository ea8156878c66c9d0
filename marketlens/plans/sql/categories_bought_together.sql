-- Pairs of categories with common buyers.
WITH pc AS (
    SELECT DISTINCT a.customer_unique_id AS person, p.product_category_name AS category
    FROM order_lines l
    JOIN catalog_products p ON p.product_id = l.product_id
    JOIN order_headers h ON h.order_id = l.order_id
    JOIN buyer_accounts a ON a.customer_id = h.customer_id
    WHERE p.product_category_name IS NOT NULL AND a.customer_unique_id IS NOT NULL),
n AS (SELECT category, count(*) AS persons FROM pc GROUP BY category),
both_ AS (
    SELECT x.category AS category_a, y.category AS category_b, count(*) AS persons_both
    FROM pc x JOIN pc y ON x.person = y.person AND x.category < y.category GROUP BY 1, 2)
SELECT b.category_a, b.category_b, b.persons_both, na.persons AS persons_a, nb.persons AS persons_b,
       CAST(b.persons_both AS DOUBLE) * (SELECT count(DISTINCT person) FROM pc) / (CAST(na.persons AS DOUBLE) * nb.persons) AS lift
FROM both_ b JOIN n na ON na.category = b.category_a JOIN n nb ON nb.category = b.category_b
