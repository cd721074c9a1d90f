-- Primary-key values of versions (product_id, size, color) held by two or more rows.
WITH shop_versions AS (
  SELECT
    TRY_CAST(product_id AS INTEGER) AS product_id,
    size,
    color,
    price
  FROM versions
)
SELECT product_id AS product_id, size AS size, lower(rtrim(color)) AS color, count(*) AS n_rows
FROM shop_versions
WHERE product_id IS NOT NULL AND size IS NOT NULL AND color IS NOT NULL
GROUP BY 1, 2, 3
HAVING count(*) > 1
