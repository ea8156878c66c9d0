-- Mean score of the reviews with each word or pair of words, against that of all reviews with words.
WITH r AS (
    SELECT order_id, review_id, any_value(review_score) AS score,
           regexp_extract_all(strip_accents(lower(COALESCE(any_value(review_comment_title), ''))), '\p{L}+') AS title,
           regexp_extract_all(strip_accents(lower(COALESCE(any_value(review_comment_message), ''))), '\p{L}+') AS message
    FROM order_reviews GROUP BY order_id, review_id),
t AS (
    SELECT score, list_distinct(
        title || message
        || list_transform(range(1, len(title)), lambda i: title[i] || ' ' || title[i + 1])
        || list_transform(range(1, len(message)), lambda i: message[i] || ' ' || message[i + 1])) AS terms
    FROM r WHERE len(title) + len(message) > 0),
base AS (SELECT avg(score) AS mean, stddev_pop(score) AS spread FROM t),
each_term AS (SELECT score, unnest(terms) AS term FROM t),
g AS (SELECT term, count(*) AS reviews, avg(score) AS avg_score FROM each_term GROUP BY term)
SELECT term, CASE WHEN term LIKE '% %' THEN 2 ELSE 1 END AS words, reviews, avg_score, avg_score - mean AS score_gap,
       (avg_score - mean) * sqrt(reviews) / NULLIF(spread, 0) AS strength
FROM g, base
