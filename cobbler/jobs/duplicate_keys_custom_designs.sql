-- Primary-key values of custom_designs (product_id, size, color, color_sole, color_tongue, color_heel) held by two or more rows.
WITH shop_custom_designs AS (
  SELECT
    TRY_CAST(product_id AS INTEGER) AS product_id,
    size,
    color,
    material,
    color_sole,
    color_tongue,
    color_heel,
    personalization
  FROM custom_designs
)
SELECT product_id AS product_id, size AS size, lower(rtrim(color)) AS color, lower(rtrim(color_sole)) AS color_sole, lower(rtrim(color_tongue)) AS color_tongue, lower(rtrim(color_heel)) AS color_heel, count(*) AS n_rows
FROM shop_custom_designs
WHERE product_id IS NOT NULL AND size IS NOT NULL AND color IS NOT NULL AND color_sole IS NOT NULL AND color_tongue IS NOT NULL AND color_heel IS NOT NULL
GROUP BY 1, 2, 3, 4, 5, 6
HAVING count(*) > 1
