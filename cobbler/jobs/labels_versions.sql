-- Every incoming versions row with the sorted labels of the rules it breaks.
WITH m_versions AS (
  SELECT
    TRY_CAST(product_id AS INTEGER) AS product_id,
    size,
    color,
    price
  FROM versions
),
m_products AS (
  SELECT
    TRY_CAST(product_id AS INTEGER) AS product_id,
    name,
    category
  FROM products
),
m_sizes AS (
  SELECT
    CASE WHEN regexp_full_match(code, ' *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? *') THEN TRY_CAST(trim(code) AS DECIMAL(10,2)) END AS size
  FROM lookup_values
  WHERE lookup = 'size'
),
dup AS (SELECT product_id AS product_id, size AS size, lower(rtrim(color)) AS color FROM m_versions WHERE product_id IS NOT NULL AND size IS NOT NULL AND color IS NOT NULL GROUP BY ALL HAVING count(*) > 1),
r AS (SELECT color, price, product_id, size, TRY_CAST(product_id AS INTEGER) AS conf_product_id, size AS conf_size, color AS conf_color, price AS conf_price FROM versions)
SELECT r.conf_product_id AS product_id, r.conf_size AS size, r.conf_color AS color, r.conf_price AS price,
  list_sort(list_filter([
    CASE WHEN r.product_id IS NULL THEN 'null:product_id' END,
    CASE WHEN r.product_id IS NOT NULL AND r.conf_product_id IS NULL THEN 'type:product_id' END,
    CASE WHEN r.size IS NULL THEN 'null:size' END,
    CASE WHEN r.color IS NULL THEN 'null:color' END,
    CASE WHEN strlen(rtrim(r.color)) > 20 THEN 'length:color' END,
    CASE WHEN NOT (r.conf_price > 0) THEN 'ck_version_price_positive' END,
    CASE WHEN EXISTS (SELECT 1 FROM dup k WHERE k.product_id = r.conf_product_id AND k.size = r.conf_size AND k.color = lower(rtrim(r.conf_color))) THEN 'pk_versions' END,
    CASE WHEN r.conf_product_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM m_products p WHERE p.product_id = r.conf_product_id) THEN 'fk_version_product' END,
    CASE WHEN r.conf_size IS NOT NULL AND NOT EXISTS (SELECT 1 FROM m_sizes p WHERE p.size = r.conf_size) THEN 'fk_version_size' END
  ], lambda x: x IS NOT NULL)) AS violations
FROM r
