-- Primary-key values of products (product_id) held by two or more rows.
WITH shop_products AS (
  SELECT
    TRY_CAST(product_id AS INTEGER) AS product_id,
    name,
    category
  FROM products
)
SELECT product_id AS product_id, count(*) AS n_rows
FROM shop_products
WHERE product_id IS NOT NULL
GROUP BY 1
HAVING count(*) > 1
