-- Primary-key values of categories (category) held by two or more rows.
WITH shop_categories AS (
  SELECT
    code AS category
  FROM lookup_values
  WHERE lookup = 'category'
)
SELECT lower(rtrim(category)) AS category, count(*) AS n_rows
FROM shop_categories
WHERE category IS NOT NULL
GROUP BY 1
HAVING count(*) > 1
