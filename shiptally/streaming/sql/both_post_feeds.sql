SELECT * REPLACE (2 * post_id AS post_id) FROM main.api_posts
UNION ALL
SELECT * REPLACE (2 * post_id + 1 AS post_id) FROM delete_posts
