-- Primary-key values of interests (email, product_id, size, color) held by two or more rows.
WITH shop_interests AS (
  SELECT
    email,
    TRY_CAST(product_id AS INTEGER) AS product_id,
    size,
    color
  FROM interests
)
SELECT lower(rtrim(email)) AS email, product_id AS product_id, size AS size, lower(rtrim(color)) AS color, count(*) AS n_rows
FROM shop_interests
WHERE email IS NOT NULL AND product_id IS NOT NULL AND size IS NOT NULL AND color IS NOT NULL
GROUP BY 1, 2, 3, 4
HAVING count(*) > 1
