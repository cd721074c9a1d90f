-- Rows of versions for which price is above zero is false (NULL passes).
WITH shop_versions AS (
  SELECT
    TRY_CAST(product_id AS INTEGER) AS product_id,
    size,
    color,
    price
  FROM versions
)
SELECT *
FROM shop_versions
WHERE NOT (price > 0)
