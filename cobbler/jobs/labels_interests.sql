-- Every incoming interests row with the sorted labels of the rules it breaks.
WITH m_interests AS (
  SELECT
    email,
    TRY_CAST(product_id AS INTEGER) AS product_id,
    size,
    color
  FROM interests
),
m_customers AS (
  SELECT
    email,
    password,
    CASE WHEN regexp_full_match(birthdate, ' *[0-9]{4}-[0-9]{2}-[0-9]{2} *') AND substr(trim(birthdate), 1, 4) <> '0000' THEN TRY_CAST(trim(birthdate) AS DATE) END AS birthdate,
    address_country,
    address_city,
    address_postal_code,
    currency,
    coupon
  FROM customers
),
m_versions AS (
  SELECT
    TRY_CAST(product_id AS INTEGER) AS product_id,
    size,
    color,
    price
  FROM versions
),
dup AS (SELECT lower(rtrim(email)) AS email, product_id AS product_id, size AS size, lower(rtrim(color)) AS color FROM m_interests WHERE email IS NOT NULL AND product_id IS NOT NULL AND size IS NOT NULL AND color IS NOT NULL GROUP BY ALL HAVING count(*) > 1),
r AS (SELECT color, email, product_id, size, email AS conf_email, TRY_CAST(product_id AS INTEGER) AS conf_product_id, size AS conf_size, color AS conf_color FROM interests)
SELECT r.conf_email AS email, r.conf_product_id AS product_id, r.conf_size AS size, r.conf_color AS color,
  list_sort(list_filter([
    CASE WHEN r.email IS NULL THEN 'null:email' END,
    CASE WHEN strlen(rtrim(r.email)) > 50 THEN 'length:email' END,
    CASE WHEN r.product_id IS NULL THEN 'null:product_id' END,
    CASE WHEN r.product_id IS NOT NULL AND r.conf_product_id IS NULL THEN 'type:product_id' END,
    CASE WHEN r.size IS NULL THEN 'null:size' END,
    CASE WHEN r.color IS NULL THEN 'null:color' END,
    CASE WHEN strlen(rtrim(r.color)) > 20 THEN 'length:color' END,
    CASE WHEN EXISTS (SELECT 1 FROM dup k WHERE k.email = lower(rtrim(r.conf_email)) AND k.product_id = r.conf_product_id AND k.size = r.conf_size AND k.color = lower(rtrim(r.conf_color))) THEN 'pk_interests' END,
    CASE WHEN r.conf_email IS NOT NULL AND NOT EXISTS (SELECT 1 FROM m_customers p WHERE lower(rtrim(p.email)) = lower(rtrim(r.conf_email))) THEN 'fk_interest_customer' END,
    CASE WHEN r.conf_product_id IS NOT NULL AND r.conf_size IS NOT NULL AND r.conf_color IS NOT NULL AND NOT EXISTS (SELECT 1 FROM m_versions p WHERE p.product_id = r.conf_product_id AND p.size = r.conf_size AND lower(rtrim(p.color)) = lower(rtrim(r.conf_color))) THEN 'fk_interest_version' END
  ], lambda x: x IS NOT NULL)) AS violations
FROM r
