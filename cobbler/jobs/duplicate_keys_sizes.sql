-- Primary-key values of sizes (size) held by two or more rows.
WITH shop_sizes AS (
  SELECT
    CASE WHEN regexp_full_match(code, ' *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? *') THEN TRY_CAST(trim(code) AS DECIMAL(10,2)) END AS size
  FROM lookup_values
  WHERE lookup = 'size'
)
SELECT size AS size, count(*) AS n_rows
FROM shop_sizes
WHERE size IS NOT NULL
GROUP BY 1
HAVING count(*) > 1
