-- Every incoming products row with the sorted labels of the rules it breaks.
WITH m_products AS (
  SELECT
    TRY_CAST(product_id AS INTEGER) AS product_id,
    name,
    category
  FROM products
),
m_categories AS (
  SELECT
    code AS category
  FROM lookup_values
  WHERE lookup = 'category'
),
dup AS (SELECT product_id AS product_id FROM m_products WHERE product_id IS NOT NULL GROUP BY ALL HAVING count(*) > 1),
r AS (SELECT category, name, product_id, TRY_CAST(product_id AS INTEGER) AS conf_product_id, name AS conf_name, category AS conf_category FROM products)
SELECT r.conf_product_id AS product_id, r.conf_name AS name, r.conf_category AS category,
  list_sort(list_filter([
    CASE WHEN r.product_id IS NULL THEN 'null:product_id' END,
    CASE WHEN r.product_id IS NOT NULL AND r.conf_product_id IS NULL THEN 'type:product_id' END,
    CASE WHEN r.name IS NULL THEN 'null:name' END,
    CASE WHEN strlen(rtrim(r.name)) > 30 THEN 'length:name' END,
    CASE WHEN r.category IS NULL THEN 'null:category' END,
    CASE WHEN strlen(rtrim(r.category)) > 30 THEN 'length:category' END,
    CASE WHEN EXISTS (SELECT 1 FROM dup k WHERE k.product_id = r.conf_product_id) THEN 'pk_products' END,
    CASE WHEN r.conf_category IS NOT NULL AND NOT EXISTS (SELECT 1 FROM m_categories p WHERE lower(rtrim(p.category)) = lower(rtrim(r.conf_category))) THEN 'fk_product_category' END
  ], lambda x: x IS NOT NULL)) AS violations
FROM r
