-- Every incoming custom_designs row with the sorted labels of the rules it breaks.
WITH m_custom_designs AS (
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
),
m_versions AS (
  SELECT
    TRY_CAST(product_id AS INTEGER) AS product_id,
    size,
    color,
    price
  FROM versions
),
dup AS (SELECT product_id AS product_id, size AS size, lower(rtrim(color)) AS color, lower(rtrim(color_sole)) AS color_sole, lower(rtrim(color_tongue)) AS color_tongue, lower(rtrim(color_heel)) AS color_heel FROM m_custom_designs WHERE product_id IS NOT NULL AND size IS NOT NULL AND color IS NOT NULL AND color_sole IS NOT NULL AND color_tongue IS NOT NULL AND color_heel IS NOT NULL GROUP BY ALL HAVING count(*) > 1),
r AS (SELECT color, color_heel, color_sole, color_tongue, material, personalization, product_id, size, TRY_CAST(product_id AS INTEGER) AS conf_product_id, size AS conf_size, color AS conf_color, material AS conf_material, color_sole AS conf_color_sole, color_tongue AS conf_color_tongue, color_heel AS conf_color_heel, personalization AS conf_personalization FROM custom_designs)
SELECT r.conf_product_id AS product_id, r.conf_size AS size, r.conf_color AS color, r.conf_material AS material, r.conf_color_sole AS color_sole, r.conf_color_tongue AS color_tongue, r.conf_color_heel AS color_heel, r.conf_personalization AS personalization,
  list_sort(list_filter([
    CASE WHEN r.product_id IS NULL THEN 'null:product_id' END,
    CASE WHEN r.product_id IS NOT NULL AND r.conf_product_id IS NULL THEN 'type:product_id' END,
    CASE WHEN r.size IS NULL THEN 'null:size' END,
    CASE WHEN r.color IS NULL THEN 'null:color' END,
    CASE WHEN strlen(rtrim(r.color)) > 20 THEN 'length:color' END,
    CASE WHEN r.material IS NULL THEN 'null:material' END,
    CASE WHEN strlen(rtrim(r.material)) > 30 THEN 'length:material' END,
    CASE WHEN r.color_sole IS NULL THEN 'null:color_sole' END,
    CASE WHEN strlen(rtrim(r.color_sole)) > 20 THEN 'length:color_sole' END,
    CASE WHEN r.color_tongue IS NULL THEN 'null:color_tongue' END,
    CASE WHEN strlen(rtrim(r.color_tongue)) > 20 THEN 'length:color_tongue' END,
    CASE WHEN r.color_heel IS NULL THEN 'null:color_heel' END,
    CASE WHEN strlen(rtrim(r.color_heel)) > 20 THEN 'length:color_heel' END,
    CASE WHEN strlen(rtrim(r.personalization)) > 50 THEN 'length:personalization' END,
    CASE WHEN EXISTS (SELECT 1 FROM dup k WHERE k.product_id = r.conf_product_id AND k.size = r.conf_size AND k.color = lower(rtrim(r.conf_color)) AND k.color_sole = lower(rtrim(r.conf_color_sole)) AND k.color_tongue = lower(rtrim(r.conf_color_tongue)) AND k.color_heel = lower(rtrim(r.conf_color_heel))) THEN 'pk_custom_designs' END,
    CASE WHEN r.conf_product_id IS NOT NULL AND r.conf_size IS NOT NULL AND r.conf_color IS NOT NULL AND NOT EXISTS (SELECT 1 FROM m_versions p WHERE p.product_id = r.conf_product_id AND p.size = r.conf_size AND lower(rtrim(p.color)) = lower(rtrim(r.conf_color))) THEN 'fk_design_version' END
  ], lambda x: x IS NOT NULL)) AS violations
FROM r
