-- Orders with two or more review rows.
SELECT order_id, CAST(count(*) AS BIGINT) AS review_rows, CAST(count(DISTINCT review_id) AS BIGINT) AS distinct_reviews,
       CAST(min(review_score) AS BIGINT) AS min_score, CAST(max(review_score) AS BIGINT) AS max_score
FROM order_reviews GROUP BY order_id HAVING count(*) >= 2
