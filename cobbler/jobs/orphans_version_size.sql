-- Rows of versions whose (size) names no sizes row.
WITH shop_versions AS (
  SELECT
    TRY_CAST(product_id AS INTEGER) AS product_id,
    size,
    color,
    price
  FROM versions
),
shop_sizes AS (
  SELECT
    CASE WHEN regexp_full_match(code, ' *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? *') THEN TRY_CAST(trim(code) AS DECIMAL(10,2)) END AS size
  FROM lookup_values
  WHERE lookup = 'size'
)
SELECT c.*
FROM shop_versions c
WHERE c.size IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM shop_sizes p WHERE p.size = c.size)
