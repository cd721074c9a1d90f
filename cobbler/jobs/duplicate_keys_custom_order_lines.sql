-- Primary-key values of custom_order_lines (product_id, size, color, order_id, color_sole, color_tongue, color_heel) held by two or more rows.
WITH shop_custom_order_lines AS (
  SELECT
    TRY_CAST(product_id AS INTEGER) AS product_id,
    size,
    color,
    TRY_CAST(order_id AS INTEGER) AS order_id,
    color_sole,
    color_tongue,
    color_heel,
    quantity
  FROM custom_order_lines
)
SELECT product_id AS product_id, size AS size, lower(rtrim(color)) AS color, order_id AS order_id, lower(rtrim(color_sole)) AS color_sole, lower(rtrim(color_tongue)) AS color_tongue, lower(rtrim(color_heel)) AS color_heel, count(*) AS n_rows
FROM shop_custom_order_lines
WHERE product_id IS NOT NULL AND size IS NOT NULL AND color IS NOT NULL AND order_id IS NOT NULL AND color_sole IS NOT NULL AND color_tongue IS NOT NULL AND color_heel IS NOT NULL
GROUP BY 1, 2, 3, 4, 5, 6, 7
HAVING count(*) > 1
