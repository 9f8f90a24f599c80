SELECT * FROM category
UNION ALL
SELECT DISTINCT id, url, submitted_at, NULL, false, 0::SMALLINT, '', 0::SMALLINT, 1
FROM category_submission
WHERE length(url) BETWEEN 1 AND 2044 AND id NOT IN (SELECT id FROM category)
