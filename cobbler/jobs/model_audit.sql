-- Violations of every declared rule per table, zeros included.
WITH lab_countries AS (SELECT * FROM (WITH r AS (
  SELECT lookup, code,
    CASE WHEN lookup = 'size' AND regexp_full_match(code, ' *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? *') THEN TRY_CAST(trim(code) AS DECIMAL(10,2)) END AS size
  FROM lookup_values
  WHERE lookup IN ('country', 'currency', 'category', 'size')
),
dup_text AS (SELECT lookup, lower(rtrim(code)) AS k FROM r WHERE lookup <> 'size' AND code IS NOT NULL GROUP BY ALL HAVING count(*) > 1),
dup_size AS (SELECT size FROM r WHERE lookup = 'size' AND size IS NOT NULL GROUP BY ALL HAVING count(*) > 1)
SELECT lookup, code, size,
  list_sort(list_filter([
    CASE WHEN code IS NULL THEN 'null:' || lookup END,
    CASE WHEN lookup = 'size' AND code IS NOT NULL AND size IS NULL THEN 'type:size' END,
    CASE WHEN lookup = 'country' AND strlen(rtrim(code)) > 20 THEN 'length:country' END,
    CASE WHEN lookup = 'currency' AND strlen(rtrim(code)) > 20 THEN 'length:currency' END,
    CASE WHEN lookup = 'category' AND strlen(rtrim(code)) > 30 THEN 'length:category' END,
    CASE WHEN lookup <> 'size' AND EXISTS (SELECT 1 FROM dup_text d WHERE d.lookup = r.lookup AND d.k = lower(rtrim(r.code)))
         THEN CASE lookup WHEN 'country' THEN 'pk_countries' WHEN 'currency' THEN 'pk_currencies' ELSE 'pk_categories' END END,
    CASE WHEN lookup = 'size' AND EXISTS (SELECT 1 FROM dup_size d WHERE d.size = r.size) THEN 'pk_sizes' END
  ], lambda x: x IS NOT NULL)) AS violations
FROM r
) WHERE lookup = 'country'),
dup_countries AS (WITH shop_countries AS (
  SELECT
    code AS country
  FROM lookup_values
  WHERE lookup = 'country'
)
SELECT lower(rtrim(country)) AS country, count(*) AS n_rows
FROM shop_countries
WHERE country IS NOT NULL
GROUP BY 1
HAVING count(*) > 1
),
lab_currencies AS (SELECT * FROM (WITH r AS (
  SELECT lookup, code,
    CASE WHEN lookup = 'size' AND regexp_full_match(code, ' *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? *') THEN TRY_CAST(trim(code) AS DECIMAL(10,2)) END AS size
  FROM lookup_values
  WHERE lookup IN ('country', 'currency', 'category', 'size')
),
dup_text AS (SELECT lookup, lower(rtrim(code)) AS k FROM r WHERE lookup <> 'size' AND code IS NOT NULL GROUP BY ALL HAVING count(*) > 1),
dup_size AS (SELECT size FROM r WHERE lookup = 'size' AND size IS NOT NULL GROUP BY ALL HAVING count(*) > 1)
SELECT lookup, code, size,
  list_sort(list_filter([
    CASE WHEN code IS NULL THEN 'null:' || lookup END,
    CASE WHEN lookup = 'size' AND code IS NOT NULL AND size IS NULL THEN 'type:size' END,
    CASE WHEN lookup = 'country' AND strlen(rtrim(code)) > 20 THEN 'length:country' END,
    CASE WHEN lookup = 'currency' AND strlen(rtrim(code)) > 20 THEN 'length:currency' END,
    CASE WHEN lookup = 'category' AND strlen(rtrim(code)) > 30 THEN 'length:category' END,
    CASE WHEN lookup <> 'size' AND EXISTS (SELECT 1 FROM dup_text d WHERE d.lookup = r.lookup AND d.k = lower(rtrim(r.code)))
         THEN CASE lookup WHEN 'country' THEN 'pk_countries' WHEN 'currency' THEN 'pk_currencies' ELSE 'pk_categories' END END,
    CASE WHEN lookup = 'size' AND EXISTS (SELECT 1 FROM dup_size d WHERE d.size = r.size) THEN 'pk_sizes' END
  ], lambda x: x IS NOT NULL)) AS violations
FROM r
) WHERE lookup = 'currency'),
dup_currencies AS (WITH shop_currencies AS (
  SELECT
    code AS currency
  FROM lookup_values
  WHERE lookup = 'currency'
)
SELECT lower(rtrim(currency)) AS currency, count(*) AS n_rows
FROM shop_currencies
WHERE currency IS NOT NULL
GROUP BY 1
HAVING count(*) > 1
),
lab_categories AS (SELECT * FROM (WITH r AS (
  SELECT lookup, code,
    CASE WHEN lookup = 'size' AND regexp_full_match(code, ' *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? *') THEN TRY_CAST(trim(code) AS DECIMAL(10,2)) END AS size
  FROM lookup_values
  WHERE lookup IN ('country', 'currency', 'category', 'size')
),
dup_text AS (SELECT lookup, lower(rtrim(code)) AS k FROM r WHERE lookup <> 'size' AND code IS NOT NULL GROUP BY ALL HAVING count(*) > 1),
dup_size AS (SELECT size FROM r WHERE lookup = 'size' AND size IS NOT NULL GROUP BY ALL HAVING count(*) > 1)
SELECT lookup, code, size,
  list_sort(list_filter([
    CASE WHEN code IS NULL THEN 'null:' || lookup END,
    CASE WHEN lookup = 'size' AND code IS NOT NULL AND size IS NULL THEN 'type:size' END,
    CASE WHEN lookup = 'country' AND strlen(rtrim(code)) > 20 THEN 'length:country' END,
    CASE WHEN lookup = 'currency' AND strlen(rtrim(code)) > 20 THEN 'length:currency' END,
    CASE WHEN lookup = 'category' AND strlen(rtrim(code)) > 30 THEN 'length:category' END,
    CASE WHEN lookup <> 'size' AND EXISTS (SELECT 1 FROM dup_text d WHERE d.lookup = r.lookup AND d.k = lower(rtrim(r.code)))
         THEN CASE lookup WHEN 'country' THEN 'pk_countries' WHEN 'currency' THEN 'pk_currencies' ELSE 'pk_categories' END END,
    CASE WHEN lookup = 'size' AND EXISTS (SELECT 1 FROM dup_size d WHERE d.size = r.size) THEN 'pk_sizes' END
  ], lambda x: x IS NOT NULL)) AS violations
FROM r
) WHERE lookup = 'category'),
dup_categories AS (WITH shop_categories AS (
  SELECT
    code AS category
  FROM lookup_values
  WHERE lookup = 'category'
)
SELECT lower(rtrim(category)) AS category, count(*) AS n_rows
FROM shop_categories
WHERE category IS NOT NULL
GROUP BY 1
HAVING count(*) > 1
),
lab_sizes AS (SELECT * FROM (WITH r AS (
  SELECT lookup, code,
    CASE WHEN lookup = 'size' AND regexp_full_match(code, ' *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? *') THEN TRY_CAST(trim(code) AS DECIMAL(10,2)) END AS size
  FROM lookup_values
  WHERE lookup IN ('country', 'currency', 'category', 'size')
),
dup_text AS (SELECT lookup, lower(rtrim(code)) AS k FROM r WHERE lookup <> 'size' AND code IS NOT NULL GROUP BY ALL HAVING count(*) > 1),
dup_size AS (SELECT size FROM r WHERE lookup = 'size' AND size IS NOT NULL GROUP BY ALL HAVING count(*) > 1)
SELECT lookup, code, size,
  list_sort(list_filter([
    CASE WHEN code IS NULL THEN 'null:' || lookup END,
    CASE WHEN lookup = 'size' AND code IS NOT NULL AND size IS NULL THEN 'type:size' END,
    CASE WHEN lookup = 'country' AND strlen(rtrim(code)) > 20 THEN 'length:country' END,
    CASE WHEN lookup = 'currency' AND strlen(rtrim(code)) > 20 THEN 'length:currency' END,
    CASE WHEN lookup = 'category' AND strlen(rtrim(code)) > 30 THEN 'length:category' END,
    CASE WHEN lookup <> 'size' AND EXISTS (SELECT 1 FROM dup_text d WHERE d.lookup = r.lookup AND d.k = lower(rtrim(r.code)))
         THEN CASE lookup WHEN 'country' THEN 'pk_countries' WHEN 'currency' THEN 'pk_currencies' ELSE 'pk_categories' END END,
    CASE WHEN lookup = 'size' AND EXISTS (SELECT 1 FROM dup_size d WHERE d.size = r.size) THEN 'pk_sizes' END
  ], lambda x: x IS NOT NULL)) AS violations
FROM r
) WHERE lookup = 'size'),
dup_sizes AS (WITH shop_sizes AS (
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
),
lab_customers AS (WITH m_customers AS (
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
m_countries AS (
  SELECT
    code AS country
  FROM lookup_values
  WHERE lookup = 'country'
),
m_currencies AS (
  SELECT
    code AS currency
  FROM lookup_values
  WHERE lookup = 'currency'
),
dup AS (SELECT lower(rtrim(email)) AS email FROM m_customers WHERE email IS NOT NULL GROUP BY ALL HAVING count(*) > 1),
r AS (SELECT address_city, address_country, address_postal_code, birthdate, coupon, currency, email, password, email AS conf_email, password AS conf_password, CASE WHEN regexp_full_match(birthdate, ' *[0-9]{4}-[0-9]{2}-[0-9]{2} *') AND substr(trim(birthdate), 1, 4) <> '0000' THEN TRY_CAST(trim(birthdate) AS DATE) END AS conf_birthdate, address_country AS conf_address_country, address_city AS conf_address_city, address_postal_code AS conf_address_postal_code, currency AS conf_currency, coupon AS conf_coupon FROM customers)
SELECT r.conf_email AS email, r.conf_password AS password, r.conf_birthdate AS birthdate, r.conf_address_country AS address_country, r.conf_address_city AS address_city, r.conf_address_postal_code AS address_postal_code, r.conf_currency AS currency, r.conf_coupon AS coupon,
  list_sort(list_filter([
    CASE WHEN r.email IS NULL THEN 'null:email' END,
    CASE WHEN strlen(rtrim(r.email)) > 50 THEN 'length:email' END,
    CASE WHEN r.password IS NULL THEN 'null:password' END,
    CASE WHEN strlen(rtrim(r.password)) > 20 THEN 'length:password' END,
    CASE WHEN r.birthdate IS NOT NULL AND r.conf_birthdate IS NULL THEN 'type:birthdate' END,
    CASE WHEN strlen(rtrim(r.address_country)) > 20 THEN 'length:address_country' END,
    CASE WHEN strlen(rtrim(r.address_city)) > 50 THEN 'length:address_city' END,
    CASE WHEN strlen(rtrim(r.address_postal_code)) > 20 THEN 'length:address_postal_code' END,
    CASE WHEN strlen(rtrim(r.currency)) > 20 THEN 'length:currency' END,
    CASE WHEN NOT (strlen(r.conf_password) >= 8) THEN 'ck_password_length' END,
    CASE WHEN NOT (CAST(r.conf_birthdate AS TIMESTAMP) < TIMESTAMP '2024-07-01 00:00:00') THEN 'ck_birthdate_past' END,
    CASE WHEN NOT (r.conf_email LIKE '%@%.%') THEN 'ck_email_shape' END,
    CASE WHEN EXISTS (SELECT 1 FROM dup k WHERE k.email = lower(rtrim(r.conf_email))) THEN 'pk_customers' END,
    CASE WHEN r.conf_address_country IS NOT NULL AND NOT EXISTS (SELECT 1 FROM m_countries p WHERE lower(rtrim(p.country)) = lower(rtrim(r.conf_address_country))) THEN 'fk_customer_country' END,
    CASE WHEN r.conf_currency IS NOT NULL AND NOT EXISTS (SELECT 1 FROM m_currencies p WHERE lower(rtrim(p.currency)) = lower(rtrim(r.conf_currency))) THEN 'fk_customer_currency' END
  ], lambda x: x IS NOT NULL)) AS violations
FROM r
),
dup_customers AS (WITH shop_customers AS (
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
)
SELECT lower(rtrim(email)) AS email, count(*) AS n_rows
FROM shop_customers
WHERE email IS NOT NULL
GROUP BY 1
HAVING count(*) > 1
),
lab_products AS (WITH m_products AS (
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
),
dup_products AS (WITH shop_products AS (
  SELECT
    TRY_CAST(product_id AS INTEGER) AS product_id,
    name,
    category
  FROM products
)
SELECT product_id AS product_id, count(*) AS n_rows
FROM shop_products
WHERE product_id IS NOT NULL
GROUP BY 1
HAVING count(*) > 1
),
lab_credit_cards AS (WITH m_credit_cards AS (
  SELECT
    card_number,
    TRY_CAST(owner_id AS INTEGER) AS owner_id,
    expiration,
    cvv,
    customer_email
  FROM credit_cards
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
dup AS (SELECT lower(rtrim(card_number)) AS card_number FROM m_credit_cards WHERE card_number IS NOT NULL GROUP BY ALL HAVING count(*) > 1),
r AS (SELECT card_number, customer_email, cvv, expiration, owner_id, card_number AS conf_card_number, TRY_CAST(owner_id AS INTEGER) AS conf_owner_id, expiration AS conf_expiration, cvv AS conf_cvv, customer_email AS conf_customer_email FROM credit_cards)
SELECT r.conf_card_number AS card_number, r.conf_owner_id AS owner_id, r.conf_expiration AS expiration, r.conf_cvv AS cvv, r.conf_customer_email AS customer_email,
  list_sort(list_filter([
    CASE WHEN r.card_number IS NULL THEN 'null:card_number' END,
    CASE WHEN strlen(rtrim(r.card_number)) > 20 THEN 'length:card_number' END,
    CASE WHEN r.owner_id IS NULL THEN 'null:owner_id' END,
    CASE WHEN r.owner_id IS NOT NULL AND r.conf_owner_id IS NULL THEN 'type:owner_id' END,
    CASE WHEN r.expiration IS NULL THEN 'null:expiration' END,
    CASE WHEN r.cvv IS NULL THEN 'null:cvv' END,
    CASE WHEN r.customer_email IS NULL THEN 'null:customer_email' END,
    CASE WHEN strlen(rtrim(r.customer_email)) > 50 THEN 'length:customer_email' END,
    CASE WHEN NOT (strlen(r.conf_card_number) <= 16) THEN 'ck_card_length' END,
    CASE WHEN NOT (CAST(r.conf_expiration AS TIMESTAMP) > TIMESTAMP '2024-07-01 00:00:00') THEN 'ck_card_unexpired' END,
    CASE WHEN EXISTS (SELECT 1 FROM dup k WHERE k.card_number = lower(rtrim(r.conf_card_number))) THEN 'pk_credit_cards' END,
    CASE WHEN r.conf_customer_email IS NOT NULL AND NOT EXISTS (SELECT 1 FROM m_customers p WHERE lower(rtrim(p.email)) = lower(rtrim(r.conf_customer_email))) THEN 'fk_card_customer' END
  ], lambda x: x IS NOT NULL)) AS violations
FROM r
),
dup_credit_cards AS (WITH shop_credit_cards AS (
  SELECT
    card_number,
    TRY_CAST(owner_id AS INTEGER) AS owner_id,
    expiration,
    cvv,
    customer_email
  FROM credit_cards
)
SELECT lower(rtrim(card_number)) AS card_number, count(*) AS n_rows
FROM shop_credit_cards
WHERE card_number IS NOT NULL
GROUP BY 1
HAVING count(*) > 1
),
lab_versions AS (WITH m_versions AS (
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
),
dup_versions AS (WITH shop_versions AS (
  SELECT
    TRY_CAST(product_id AS INTEGER) AS product_id,
    size,
    color,
    price
  FROM versions
)
SELECT product_id AS product_id, size AS size, lower(rtrim(color)) AS color, count(*) AS n_rows
FROM shop_versions
WHERE product_id IS NOT NULL AND size IS NOT NULL AND color IS NOT NULL
GROUP BY 1, 2, 3
HAVING count(*) > 1
),
lab_orders AS (WITH m_orders AS (
  SELECT
    TRY_CAST(order_id AS INTEGER) AS order_id,
    order_date,
    eta,
    CASE WHEN (CASE WHEN regexp_full_match(total_price, ' *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? *') THEN TRY_CAST(trim(total_price) AS DECIMAL(19,4)) END) BETWEEN -922337203685477.5808 AND 922337203685477.5807 THEN (CASE WHEN regexp_full_match(total_price, ' *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? *') THEN TRY_CAST(trim(total_price) AS DECIMAL(19,4)) END) END AS total_price,
    card_number,
    use_coupon
  FROM shop_orders
),
m_credit_cards AS (
  SELECT
    card_number,
    TRY_CAST(owner_id AS INTEGER) AS owner_id,
    expiration,
    cvv,
    customer_email
  FROM credit_cards
),
dup AS (SELECT order_id AS order_id FROM m_orders WHERE order_id IS NOT NULL GROUP BY ALL HAVING count(*) > 1),
r AS (SELECT card_number, eta, order_date, order_id, total_price, use_coupon, TRY_CAST(order_id AS INTEGER) AS conf_order_id, order_date AS conf_order_date, eta AS conf_eta, CASE WHEN (CASE WHEN regexp_full_match(total_price, ' *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? *') THEN TRY_CAST(trim(total_price) AS DECIMAL(19,4)) END) BETWEEN -922337203685477.5808 AND 922337203685477.5807 THEN (CASE WHEN regexp_full_match(total_price, ' *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? *') THEN TRY_CAST(trim(total_price) AS DECIMAL(19,4)) END) END AS conf_total_price, card_number AS conf_card_number, use_coupon AS conf_use_coupon FROM shop_orders)
SELECT r.conf_order_id AS order_id, r.conf_order_date AS order_date, r.conf_eta AS eta, r.conf_total_price AS total_price, r.conf_card_number AS card_number, r.conf_use_coupon AS use_coupon,
  list_sort(list_filter([
    CASE WHEN r.order_id IS NULL THEN 'null:order_id' END,
    CASE WHEN r.order_id IS NOT NULL AND r.conf_order_id IS NULL THEN 'type:order_id' END,
    CASE WHEN r.order_date IS NULL THEN 'null:order_date' END,
    CASE WHEN r.eta IS NULL THEN 'null:eta' END,
    CASE WHEN r.total_price IS NULL THEN 'null:total_price' END,
    CASE WHEN r.total_price IS NOT NULL AND r.conf_total_price IS NULL THEN 'type:total_price' END,
    CASE WHEN r.card_number IS NULL THEN 'null:card_number' END,
    CASE WHEN strlen(rtrim(r.card_number)) > 20 THEN 'length:card_number' END,
    CASE WHEN NOT (r.conf_total_price > 0) THEN 'ck_order_total_positive' END,
    CASE WHEN EXISTS (SELECT 1 FROM dup k WHERE k.order_id = r.conf_order_id) THEN 'pk_orders' END,
    CASE WHEN r.conf_card_number IS NOT NULL AND NOT EXISTS (SELECT 1 FROM m_credit_cards p WHERE lower(rtrim(p.card_number)) = lower(rtrim(r.conf_card_number))) THEN 'fk_order_card' END
  ], lambda x: x IS NOT NULL)) AS violations
FROM r
),
dup_orders AS (WITH shop_orders AS (
  SELECT
    TRY_CAST(order_id AS INTEGER) AS order_id,
    order_date,
    eta,
    CASE WHEN (CASE WHEN regexp_full_match(total_price, ' *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? *') THEN TRY_CAST(trim(total_price) AS DECIMAL(19,4)) END) BETWEEN -922337203685477.5808 AND 922337203685477.5807 THEN (CASE WHEN regexp_full_match(total_price, ' *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? *') THEN TRY_CAST(trim(total_price) AS DECIMAL(19,4)) END) END AS total_price,
    card_number,
    use_coupon
  FROM shop_orders
)
SELECT order_id AS order_id, count(*) AS n_rows
FROM shop_orders
WHERE order_id IS NOT NULL
GROUP BY 1
HAVING count(*) > 1
),
lab_custom_designs AS (WITH m_custom_designs AS (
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
),
dup_custom_designs AS (WITH shop_custom_designs AS (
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
),
lab_interests AS (WITH m_interests AS (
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
),
dup_interests AS (WITH shop_interests AS (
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
),
lab_order_lines AS (WITH m_order_lines AS (
  SELECT
    TRY_CAST(order_id AS INTEGER) AS order_id,
    TRY_CAST(product_id AS INTEGER) AS product_id,
    quantity
  FROM order_lines
),
m_orders AS (
  SELECT
    TRY_CAST(order_id AS INTEGER) AS order_id,
    order_date,
    eta,
    CASE WHEN (CASE WHEN regexp_full_match(total_price, ' *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? *') THEN TRY_CAST(trim(total_price) AS DECIMAL(19,4)) END) BETWEEN -922337203685477.5808 AND 922337203685477.5807 THEN (CASE WHEN regexp_full_match(total_price, ' *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? *') THEN TRY_CAST(trim(total_price) AS DECIMAL(19,4)) END) END AS total_price,
    card_number,
    use_coupon
  FROM shop_orders
),
m_products AS (
  SELECT
    TRY_CAST(product_id AS INTEGER) AS product_id,
    name,
    category
  FROM products
),
dup AS (SELECT order_id AS order_id, product_id AS product_id FROM m_order_lines WHERE order_id IS NOT NULL AND product_id IS NOT NULL GROUP BY ALL HAVING count(*) > 1),
r AS (SELECT order_id, product_id, quantity, TRY_CAST(order_id AS INTEGER) AS conf_order_id, TRY_CAST(product_id AS INTEGER) AS conf_product_id, quantity AS conf_quantity FROM order_lines)
SELECT r.conf_order_id AS order_id, r.conf_product_id AS product_id, r.conf_quantity AS quantity,
  list_sort(list_filter([
    CASE WHEN r.order_id IS NULL THEN 'null:order_id' END,
    CASE WHEN r.order_id IS NOT NULL AND r.conf_order_id IS NULL THEN 'type:order_id' END,
    CASE WHEN r.product_id IS NULL THEN 'null:product_id' END,
    CASE WHEN r.product_id IS NOT NULL AND r.conf_product_id IS NULL THEN 'type:product_id' END,
    CASE WHEN NOT (r.conf_quantity > 0) THEN 'ck_line_quantity_positive' END,
    CASE WHEN EXISTS (SELECT 1 FROM dup k WHERE k.order_id = r.conf_order_id AND k.product_id = r.conf_product_id) THEN 'pk_order_lines' END,
    CASE WHEN r.conf_order_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM m_orders p WHERE p.order_id = r.conf_order_id) THEN 'fk_line_order' END,
    CASE WHEN r.conf_product_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM m_products p WHERE p.product_id = r.conf_product_id) THEN 'fk_line_product' END
  ], lambda x: x IS NOT NULL)) AS violations
FROM r
),
dup_order_lines AS (WITH shop_order_lines AS (
  SELECT
    TRY_CAST(order_id AS INTEGER) AS order_id,
    TRY_CAST(product_id AS INTEGER) AS product_id,
    quantity
  FROM order_lines
)
SELECT order_id AS order_id, product_id AS product_id, count(*) AS n_rows
FROM shop_order_lines
WHERE order_id IS NOT NULL AND product_id IS NOT NULL
GROUP BY 1, 2
HAVING count(*) > 1
),
lab_custom_order_lines AS (WITH m_custom_order_lines AS (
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
),
m_custom_designs AS (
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
m_orders AS (
  SELECT
    TRY_CAST(order_id AS INTEGER) AS order_id,
    order_date,
    eta,
    CASE WHEN (CASE WHEN regexp_full_match(total_price, ' *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? *') THEN TRY_CAST(trim(total_price) AS DECIMAL(19,4)) END) BETWEEN -922337203685477.5808 AND 922337203685477.5807 THEN (CASE WHEN regexp_full_match(total_price, ' *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? *') THEN TRY_CAST(trim(total_price) AS DECIMAL(19,4)) END) END AS total_price,
    card_number,
    use_coupon
  FROM shop_orders
),
dup AS (SELECT product_id AS product_id, size AS size, lower(rtrim(color)) AS color, order_id AS order_id, lower(rtrim(color_sole)) AS color_sole, lower(rtrim(color_tongue)) AS color_tongue, lower(rtrim(color_heel)) AS color_heel FROM m_custom_order_lines WHERE product_id IS NOT NULL AND size IS NOT NULL AND color IS NOT NULL AND order_id IS NOT NULL AND color_sole IS NOT NULL AND color_tongue IS NOT NULL AND color_heel IS NOT NULL GROUP BY ALL HAVING count(*) > 1),
r AS (SELECT color, color_heel, color_sole, color_tongue, order_id, product_id, quantity, size, TRY_CAST(product_id AS INTEGER) AS conf_product_id, size AS conf_size, color AS conf_color, TRY_CAST(order_id AS INTEGER) AS conf_order_id, color_sole AS conf_color_sole, color_tongue AS conf_color_tongue, color_heel AS conf_color_heel, quantity AS conf_quantity FROM custom_order_lines)
SELECT r.conf_product_id AS product_id, r.conf_size AS size, r.conf_color AS color, r.conf_order_id AS order_id, r.conf_color_sole AS color_sole, r.conf_color_tongue AS color_tongue, r.conf_color_heel AS color_heel, r.conf_quantity AS quantity,
  list_sort(list_filter([
    CASE WHEN r.product_id IS NULL THEN 'null:product_id' END,
    CASE WHEN r.product_id IS NOT NULL AND r.conf_product_id IS NULL THEN 'type:product_id' END,
    CASE WHEN r.size IS NULL THEN 'null:size' END,
    CASE WHEN r.color IS NULL THEN 'null:color' END,
    CASE WHEN strlen(rtrim(r.color)) > 20 THEN 'length:color' END,
    CASE WHEN r.order_id IS NULL THEN 'null:order_id' END,
    CASE WHEN r.order_id IS NOT NULL AND r.conf_order_id IS NULL THEN 'type:order_id' END,
    CASE WHEN r.color_sole IS NULL THEN 'null:color_sole' END,
    CASE WHEN strlen(rtrim(r.color_sole)) > 20 THEN 'length:color_sole' END,
    CASE WHEN r.color_tongue IS NULL THEN 'null:color_tongue' END,
    CASE WHEN strlen(rtrim(r.color_tongue)) > 20 THEN 'length:color_tongue' END,
    CASE WHEN r.color_heel IS NULL THEN 'null:color_heel' END,
    CASE WHEN strlen(rtrim(r.color_heel)) > 20 THEN 'length:color_heel' END,
    CASE WHEN EXISTS (SELECT 1 FROM dup k WHERE k.product_id = r.conf_product_id AND k.size = r.conf_size AND k.color = lower(rtrim(r.conf_color)) AND k.order_id = r.conf_order_id AND k.color_sole = lower(rtrim(r.conf_color_sole)) AND k.color_tongue = lower(rtrim(r.conf_color_tongue)) AND k.color_heel = lower(rtrim(r.conf_color_heel))) THEN 'pk_custom_order_lines' END,
    CASE WHEN r.conf_product_id IS NOT NULL AND r.conf_size IS NOT NULL AND r.conf_color IS NOT NULL AND r.conf_color_sole IS NOT NULL AND r.conf_color_tongue IS NOT NULL AND r.conf_color_heel IS NOT NULL AND NOT EXISTS (SELECT 1 FROM m_custom_designs p WHERE p.product_id = r.conf_product_id AND p.size = r.conf_size AND lower(rtrim(p.color)) = lower(rtrim(r.conf_color)) AND lower(rtrim(p.color_sole)) = lower(rtrim(r.conf_color_sole)) AND lower(rtrim(p.color_tongue)) = lower(rtrim(r.conf_color_tongue)) AND lower(rtrim(p.color_heel)) = lower(rtrim(r.conf_color_heel))) THEN 'fk_custom_line_design' END,
    CASE WHEN r.conf_order_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM m_orders p WHERE p.order_id = r.conf_order_id) THEN 'fk_custom_line_order' END
  ], lambda x: x IS NOT NULL)) AS violations
FROM r
),
dup_custom_order_lines AS (WITH shop_custom_order_lines AS (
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
)
SELECT 'countries' AS table_name, 'pk_countries' AS rule, 'pk' AS kind, CAST(count(*) AS BIGINT) AS n_violations FROM dup_countries
UNION ALL
SELECT 'countries' AS table_name, 'null:country' AS rule, 'null' AS kind, CAST(count(*) FILTER (WHERE list_contains(violations, 'null:country')) AS BIGINT) AS n_violations FROM lab_countries
UNION ALL
SELECT 'countries' AS table_name, 'length:country' AS rule, 'length' AS kind, CAST(count(*) FILTER (WHERE list_contains(violations, 'length:country')) AS BIGINT) AS n_violations FROM lab_countries
UNION ALL
SELECT 'currencies' AS table_name, 'pk_currencies' AS rule, 'pk' AS kind, CAST(count(*) AS BIGINT) AS n_violations FROM dup_currencies
UNION ALL
SELECT 'currencies' AS table_name, 'null:currency' AS rule, 'null' AS kind, CAST(count(*) FILTER (WHERE list_contains(violations, 'null:currency')) AS BIGINT) AS n_violations FROM lab_currencies
UNION ALL
SELECT 'currencies' AS table_name, 'length:currency' AS rule, 'length' AS kind, CAST(count(*) FILTER (WHERE list_contains(violations, 'length:currency')) AS BIGINT) AS n_violations FROM lab_currencies
UNION ALL
SELECT 'categories' AS table_name, 'pk_categories' AS rule, 'pk' AS kind, CAST(count(*) AS BIGINT) AS n_violations FROM dup_categories
UNION ALL
SELECT 'categories' AS table_name, 'null:category' AS rule, 'null' AS kind, CAST(count(*) FILTER (WHERE list_contains(violations, 'null:category')) AS BIGINT) AS n_violations FROM lab_categories
UNION ALL
SELECT 'categories' AS table_name, 'length:category' AS rule, 'length' AS kind, CAST(count(*) FILTER (WHERE list_contains(violations, 'length:category')) AS BIGINT) AS n_violations FROM lab_categories
UNION ALL
SELECT 'sizes' AS table_name, 'pk_sizes' AS rule, 'pk' AS kind, CAST(count(*) AS BIGINT) AS n_violations FROM dup_sizes
UNION ALL
SELECT 'sizes' AS table_name, 'null:size' AS rule, 'null' AS kind, CAST(count(*) FILTER (WHERE list_contains(violations, 'null:size')) AS BIGINT) AS n_violations FROM lab_sizes
UNION ALL
SELECT 'sizes' AS table_name, 'type:size' AS rule, 'type' AS kind, CAST(count(*) FILTER (WHERE list_contains(violations, 'type:size')) AS BIGINT) AS n_violations FROM lab_sizes
UNION ALL
SELECT 'customers' AS table_name, 'pk_customers' AS rule, 'pk' AS kind, CAST(count(*) AS BIGINT) AS n_violations FROM dup_customers
UNION ALL
SELECT 'customers' AS table_name, 'fk_customer_country' AS rule, 'fk' AS kind, CAST(count(*) FILTER (WHERE list_contains(violations, 'fk_customer_country')) AS BIGINT) AS n_violations FROM lab_customers
UNION ALL
SELECT 'customers' AS table_name, 'fk_customer_currency' AS rule, 'fk' AS kind, CAST(count(*) FILTER (WHERE list_contains(violations, 'fk_customer_currency')) AS BIGINT) AS n_violations FROM lab_customers
UNION ALL
SELECT 'customers' AS table_name, 'ck_password_length' AS rule, 'check' AS kind, CAST(count(*) FILTER (WHERE list_contains(violations, 'ck_password_length')) AS BIGINT) AS n_violations FROM lab_customers
UNION ALL
SELECT 'customers' AS table_name, 'ck_birthdate_past' AS rule, 'check' AS kind, CAST(count(*) FILTER (WHERE list_contains(violations, 'ck_birthdate_past')) AS BIGINT) AS n_violations FROM lab_customers
UNION ALL
SELECT 'customers' AS table_name, 'ck_email_shape' AS rule, 'check' AS kind, CAST(count(*) FILTER (WHERE list_contains(violations, 'ck_email_shape')) AS BIGINT) AS n_violations FROM lab_customers
UNION ALL
SELECT 'customers' AS table_name, 'null:email' AS rule, 'null' AS kind, CAST(count(*) FILTER (WHERE list_contains(violations, 'null:email')) AS BIGINT) AS n_violations FROM lab_customers
UNION ALL
SELECT 'customers' AS table_name, 'null:password' AS rule, 'null' AS kind, CAST(count(*) FILTER (WHERE list_contains(violations, 'null:password')) AS BIGINT) AS n_violations FROM lab_customers
UNION ALL
SELECT 'customers' AS table_name, 'length:email' AS rule, 'length' AS kind, CAST(count(*) FILTER (WHERE list_contains(violations, 'length:email')) AS BIGINT) AS n_violations FROM lab_customers
UNION ALL
SELECT 'customers' AS table_name, 'length:password' AS rule, 'length' AS kind, CAST(count(*) FILTER (WHERE list_contains(violations, 'length:password')) AS BIGINT) AS n_violations FROM lab_customers
UNION ALL
SELECT 'customers' AS table_name, 'length:address_country' AS rule, 'length' AS kind, CAST(count(*) FILTER (WHERE list_contains(violations, 'length:address_country')) AS BIGINT) AS n_violations FROM lab_customers
UNION ALL
SELECT 'customers' AS table_name, 'length:address_city' AS rule, 'length' AS kind, CAST(count(*) FILTER (WHERE list_contains(violations, 'length:address_city')) AS BIGINT) AS n_violations FROM lab_customers
UNION ALL
SELECT 'customers' AS table_name, 'length:address_postal_code' AS rule, 'length' AS kind, CAST(count(*) FILTER (WHERE list_contains(violations, 'length:address_postal_code')) AS BIGINT) AS n_violations FROM lab_customers
UNION ALL
SELECT 'customers' AS table_name, 'length:currency' AS rule, 'length' AS kind, CAST(count(*) FILTER (WHERE list_contains(violations, 'length:currency')) AS BIGINT) AS n_violations FROM lab_customers
UNION ALL
SELECT 'customers' AS table_name, 'type:birthdate' AS rule, 'type' AS kind, CAST(count(*) FILTER (WHERE list_contains(violations, 'type:birthdate')) AS BIGINT) AS n_violations FROM lab_customers
UNION ALL
SELECT 'products' AS table_name, 'pk_products' AS rule, 'pk' AS kind, CAST(count(*) AS BIGINT) AS n_violations FROM dup_products
UNION ALL
SELECT 'products' AS table_name, 'fk_product_category' AS rule, 'fk' AS kind, CAST(count(*) FILTER (WHERE list_contains(violations, 'fk_product_category')) AS BIGINT) AS n_violations FROM lab_products
UNION ALL
SELECT 'products' AS table_name, 'null:product_id' AS rule, 'null' AS kind, CAST(count(*) FILTER (WHERE list_contains(violations, 'null:product_id')) AS BIGINT) AS n_violations FROM lab_products
UNION ALL
SELECT 'products' AS table_name, 'null:name' AS rule, 'null' AS kind, CAST(count(*) FILTER (WHERE list_contains(violations, 'null:name')) AS BIGINT) AS n_violations FROM lab_products
UNION ALL
SELECT 'products' AS table_name, 'null:category' AS rule, 'null' AS kind, CAST(count(*) FILTER (WHERE list_contains(violations, 'null:category')) AS BIGINT) AS n_violations FROM lab_products
UNION ALL
SELECT 'products' AS table_name, 'length:name' AS rule, 'length' AS kind, CAST(count(*) FILTER (WHERE list_contains(violations, 'length:name')) AS BIGINT) AS n_violations FROM lab_products
UNION ALL
SELECT 'products' AS table_name, 'length:category' AS rule, 'length' AS kind, CAST(count(*) FILTER (WHERE list_contains(violations, 'length:category')) AS BIGINT) AS n_violations FROM lab_products
UNION ALL
SELECT 'products' AS table_name, 'type:product_id' AS rule, 'type' AS kind, CAST(count(*) FILTER (WHERE list_contains(violations, 'type:product_id')) AS BIGINT) AS n_violations FROM lab_products
UNION ALL
SELECT 'credit_cards' AS table_name, 'pk_credit_cards' AS rule, 'pk' AS kind, CAST(count(*) AS BIGINT) AS n_violations FROM dup_credit_cards
UNION ALL
SELECT 'credit_cards' AS table_name, 'fk_card_customer' AS rule, 'fk' AS kind, CAST(count(*) FILTER (WHERE list_contains(violations, 'fk_card_customer')) AS BIGINT) AS n_violations FROM lab_credit_cards
UNION ALL
SELECT 'credit_cards' AS table_name, 'ck_card_length' AS rule, 'check' AS kind, CAST(count(*) FILTER (WHERE list_contains(violations, 'ck_card_length')) AS BIGINT) AS n_violations FROM lab_credit_cards
UNION ALL
SELECT 'credit_cards' AS table_name, 'ck_card_unexpired' AS rule, 'check' AS kind, CAST(count(*) FILTER (WHERE list_contains(violations, 'ck_card_unexpired')) AS BIGINT) AS n_violations FROM lab_credit_cards
UNION ALL
SELECT 'credit_cards' AS table_name, 'null:card_number' AS rule, 'null' AS kind, CAST(count(*) FILTER (WHERE list_contains(violations, 'null:card_number')) AS BIGINT) AS n_violations FROM lab_credit_cards
UNION ALL
SELECT 'credit_cards' AS table_name, 'null:owner_id' AS rule, 'null' AS kind, CAST(count(*) FILTER (WHERE list_contains(violations, 'null:owner_id')) AS BIGINT) AS n_violations FROM lab_credit_cards
UNION ALL
SELECT 'credit_cards' AS table_name, 'null:expiration' AS rule, 'null' AS kind, CAST(count(*) FILTER (WHERE list_contains(violations, 'null:expiration')) AS BIGINT) AS n_violations FROM lab_credit_cards
UNION ALL
SELECT 'credit_cards' AS table_name, 'null:cvv' AS rule, 'null' AS kind, CAST(count(*) FILTER (WHERE list_contains(violations, 'null:cvv')) AS BIGINT) AS n_violations FROM lab_credit_cards
UNION ALL
SELECT 'credit_cards' AS table_name, 'null:customer_email' AS rule, 'null' AS kind, CAST(count(*) FILTER (WHERE list_contains(violations, 'null:customer_email')) AS BIGINT) AS n_violations FROM lab_credit_cards
UNION ALL
SELECT 'credit_cards' AS table_name, 'length:card_number' AS rule, 'length' AS kind, CAST(count(*) FILTER (WHERE list_contains(violations, 'length:card_number')) AS BIGINT) AS n_violations FROM lab_credit_cards
UNION ALL
SELECT 'credit_cards' AS table_name, 'length:customer_email' AS rule, 'length' AS kind, CAST(count(*) FILTER (WHERE list_contains(violations, 'length:customer_email')) AS BIGINT) AS n_violations FROM lab_credit_cards
UNION ALL
SELECT 'credit_cards' AS table_name, 'type:owner_id' AS rule, 'type' AS kind, CAST(count(*) FILTER (WHERE list_contains(violations, 'type:owner_id')) AS BIGINT) AS n_violations FROM lab_credit_cards
UNION ALL
SELECT 'versions' AS table_name, 'pk_versions' AS rule, 'pk' AS kind, CAST(count(*) AS BIGINT) AS n_violations FROM dup_versions
UNION ALL
SELECT 'versions' AS table_name, 'fk_version_product' AS rule, 'fk' AS kind, CAST(count(*) FILTER (WHERE list_contains(violations, 'fk_version_product')) AS BIGINT) AS n_violations FROM lab_versions
UNION ALL
SELECT 'versions' AS table_name, 'fk_version_size' AS rule, 'fk' AS kind, CAST(count(*) FILTER (WHERE list_contains(violations, 'fk_version_size')) AS BIGINT) AS n_violations FROM lab_versions
UNION ALL
SELECT 'versions' AS table_name, 'ck_version_price_positive' AS rule, 'check' AS kind, CAST(count(*) FILTER (WHERE list_contains(violations, 'ck_version_price_positive')) AS BIGINT) AS n_violations FROM lab_versions
UNION ALL
SELECT 'versions' AS table_name, 'null:product_id' AS rule, 'null' AS kind, CAST(count(*) FILTER (WHERE list_contains(violations, 'null:product_id')) AS BIGINT) AS n_violations FROM lab_versions
UNION ALL
SELECT 'versions' AS table_name, 'null:size' AS rule, 'null' AS kind, CAST(count(*) FILTER (WHERE list_contains(violations, 'null:size')) AS BIGINT) AS n_violations FROM lab_versions
UNION ALL
SELECT 'versions' AS table_name, 'null:color' AS rule, 'null' AS kind, CAST(count(*) FILTER (WHERE list_contains(violations, 'null:color')) AS BIGINT) AS n_violations FROM lab_versions
UNION ALL
SELECT 'versions' AS table_name, 'length:color' AS rule, 'length' AS kind, CAST(count(*) FILTER (WHERE list_contains(violations, 'length:color')) AS BIGINT) AS n_violations FROM lab_versions
UNION ALL
SELECT 'versions' AS table_name, 'type:product_id' AS rule, 'type' AS kind, CAST(count(*) FILTER (WHERE list_contains(violations, 'type:product_id')) AS BIGINT) AS n_violations FROM lab_versions
UNION ALL
SELECT 'orders' AS table_name, 'pk_orders' AS rule, 'pk' AS kind, CAST(count(*) AS BIGINT) AS n_violations FROM dup_orders
UNION ALL
SELECT 'orders' AS table_name, 'fk_order_card' AS rule, 'fk' AS kind, CAST(count(*) FILTER (WHERE list_contains(violations, 'fk_order_card')) AS BIGINT) AS n_violations FROM lab_orders
UNION ALL
SELECT 'orders' AS table_name, 'ck_order_total_positive' AS rule, 'check' AS kind, CAST(count(*) FILTER (WHERE list_contains(violations, 'ck_order_total_positive')) AS BIGINT) AS n_violations FROM lab_orders
UNION ALL
SELECT 'orders' AS table_name, 'null:order_id' AS rule, 'null' AS kind, CAST(count(*) FILTER (WHERE list_contains(violations, 'null:order_id')) AS BIGINT) AS n_violations FROM lab_orders
UNION ALL
SELECT 'orders' AS table_name, 'null:order_date' AS rule, 'null' AS kind, CAST(count(*) FILTER (WHERE list_contains(violations, 'null:order_date')) AS BIGINT) AS n_violations FROM lab_orders
UNION ALL
SELECT 'orders' AS table_name, 'null:eta' AS rule, 'null' AS kind, CAST(count(*) FILTER (WHERE list_contains(violations, 'null:eta')) AS BIGINT) AS n_violations FROM lab_orders
UNION ALL
SELECT 'orders' AS table_name, 'null:total_price' AS rule, 'null' AS kind, CAST(count(*) FILTER (WHERE list_contains(violations, 'null:total_price')) AS BIGINT) AS n_violations FROM lab_orders
UNION ALL
SELECT 'orders' AS table_name, 'null:card_number' AS rule, 'null' AS kind, CAST(count(*) FILTER (WHERE list_contains(violations, 'null:card_number')) AS BIGINT) AS n_violations FROM lab_orders
UNION ALL
SELECT 'orders' AS table_name, 'length:card_number' AS rule, 'length' AS kind, CAST(count(*) FILTER (WHERE list_contains(violations, 'length:card_number')) AS BIGINT) AS n_violations FROM lab_orders
UNION ALL
SELECT 'orders' AS table_name, 'type:order_id' AS rule, 'type' AS kind, CAST(count(*) FILTER (WHERE list_contains(violations, 'type:order_id')) AS BIGINT) AS n_violations FROM lab_orders
UNION ALL
SELECT 'orders' AS table_name, 'type:total_price' AS rule, 'type' AS kind, CAST(count(*) FILTER (WHERE list_contains(violations, 'type:total_price')) AS BIGINT) AS n_violations FROM lab_orders
UNION ALL
SELECT 'custom_designs' AS table_name, 'pk_custom_designs' AS rule, 'pk' AS kind, CAST(count(*) AS BIGINT) AS n_violations FROM dup_custom_designs
UNION ALL
SELECT 'custom_designs' AS table_name, 'fk_design_version' AS rule, 'fk' AS kind, CAST(count(*) FILTER (WHERE list_contains(violations, 'fk_design_version')) AS BIGINT) AS n_violations FROM lab_custom_designs
UNION ALL
SELECT 'custom_designs' AS table_name, 'null:product_id' AS rule, 'null' AS kind, CAST(count(*) FILTER (WHERE list_contains(violations, 'null:product_id')) AS BIGINT) AS n_violations FROM lab_custom_designs
UNION ALL
SELECT 'custom_designs' AS table_name, 'null:size' AS rule, 'null' AS kind, CAST(count(*) FILTER (WHERE list_contains(violations, 'null:size')) AS BIGINT) AS n_violations FROM lab_custom_designs
UNION ALL
SELECT 'custom_designs' AS table_name, 'null:color' AS rule, 'null' AS kind, CAST(count(*) FILTER (WHERE list_contains(violations, 'null:color')) AS BIGINT) AS n_violations FROM lab_custom_designs
UNION ALL
SELECT 'custom_designs' AS table_name, 'null:material' AS rule, 'null' AS kind, CAST(count(*) FILTER (WHERE list_contains(violations, 'null:material')) AS BIGINT) AS n_violations FROM lab_custom_designs
UNION ALL
SELECT 'custom_designs' AS table_name, 'null:color_sole' AS rule, 'null' AS kind, CAST(count(*) FILTER (WHERE list_contains(violations, 'null:color_sole')) AS BIGINT) AS n_violations FROM lab_custom_designs
UNION ALL
SELECT 'custom_designs' AS table_name, 'null:color_tongue' AS rule, 'null' AS kind, CAST(count(*) FILTER (WHERE list_contains(violations, 'null:color_tongue')) AS BIGINT) AS n_violations FROM lab_custom_designs
UNION ALL
SELECT 'custom_designs' AS table_name, 'null:color_heel' AS rule, 'null' AS kind, CAST(count(*) FILTER (WHERE list_contains(violations, 'null:color_heel')) AS BIGINT) AS n_violations FROM lab_custom_designs
UNION ALL
SELECT 'custom_designs' AS table_name, 'length:color' AS rule, 'length' AS kind, CAST(count(*) FILTER (WHERE list_contains(violations, 'length:color')) AS BIGINT) AS n_violations FROM lab_custom_designs
UNION ALL
SELECT 'custom_designs' AS table_name, 'length:material' AS rule, 'length' AS kind, CAST(count(*) FILTER (WHERE list_contains(violations, 'length:material')) AS BIGINT) AS n_violations FROM lab_custom_designs
UNION ALL
SELECT 'custom_designs' AS table_name, 'length:color_sole' AS rule, 'length' AS kind, CAST(count(*) FILTER (WHERE list_contains(violations, 'length:color_sole')) AS BIGINT) AS n_violations FROM lab_custom_designs
UNION ALL
SELECT 'custom_designs' AS table_name, 'length:color_tongue' AS rule, 'length' AS kind, CAST(count(*) FILTER (WHERE list_contains(violations, 'length:color_tongue')) AS BIGINT) AS n_violations FROM lab_custom_designs
UNION ALL
SELECT 'custom_designs' AS table_name, 'length:color_heel' AS rule, 'length' AS kind, CAST(count(*) FILTER (WHERE list_contains(violations, 'length:color_heel')) AS BIGINT) AS n_violations FROM lab_custom_designs
UNION ALL
SELECT 'custom_designs' AS table_name, 'length:personalization' AS rule, 'length' AS kind, CAST(count(*) FILTER (WHERE list_contains(violations, 'length:personalization')) AS BIGINT) AS n_violations FROM lab_custom_designs
UNION ALL
SELECT 'custom_designs' AS table_name, 'type:product_id' AS rule, 'type' AS kind, CAST(count(*) FILTER (WHERE list_contains(violations, 'type:product_id')) AS BIGINT) AS n_violations FROM lab_custom_designs
UNION ALL
SELECT 'interests' AS table_name, 'pk_interests' AS rule, 'pk' AS kind, CAST(count(*) AS BIGINT) AS n_violations FROM dup_interests
UNION ALL
SELECT 'interests' AS table_name, 'fk_interest_customer' AS rule, 'fk' AS kind, CAST(count(*) FILTER (WHERE list_contains(violations, 'fk_interest_customer')) AS BIGINT) AS n_violations FROM lab_interests
UNION ALL
SELECT 'interests' AS table_name, 'fk_interest_version' AS rule, 'fk' AS kind, CAST(count(*) FILTER (WHERE list_contains(violations, 'fk_interest_version')) AS BIGINT) AS n_violations FROM lab_interests
UNION ALL
SELECT 'interests' AS table_name, 'null:email' AS rule, 'null' AS kind, CAST(count(*) FILTER (WHERE list_contains(violations, 'null:email')) AS BIGINT) AS n_violations FROM lab_interests
UNION ALL
SELECT 'interests' AS table_name, 'null:product_id' AS rule, 'null' AS kind, CAST(count(*) FILTER (WHERE list_contains(violations, 'null:product_id')) AS BIGINT) AS n_violations FROM lab_interests
UNION ALL
SELECT 'interests' AS table_name, 'null:size' AS rule, 'null' AS kind, CAST(count(*) FILTER (WHERE list_contains(violations, 'null:size')) AS BIGINT) AS n_violations FROM lab_interests
UNION ALL
SELECT 'interests' AS table_name, 'null:color' AS rule, 'null' AS kind, CAST(count(*) FILTER (WHERE list_contains(violations, 'null:color')) AS BIGINT) AS n_violations FROM lab_interests
UNION ALL
SELECT 'interests' AS table_name, 'length:email' AS rule, 'length' AS kind, CAST(count(*) FILTER (WHERE list_contains(violations, 'length:email')) AS BIGINT) AS n_violations FROM lab_interests
UNION ALL
SELECT 'interests' AS table_name, 'length:color' AS rule, 'length' AS kind, CAST(count(*) FILTER (WHERE list_contains(violations, 'length:color')) AS BIGINT) AS n_violations FROM lab_interests
UNION ALL
SELECT 'interests' AS table_name, 'type:product_id' AS rule, 'type' AS kind, CAST(count(*) FILTER (WHERE list_contains(violations, 'type:product_id')) AS BIGINT) AS n_violations FROM lab_interests
UNION ALL
SELECT 'order_lines' AS table_name, 'pk_order_lines' AS rule, 'pk' AS kind, CAST(count(*) AS BIGINT) AS n_violations FROM dup_order_lines
UNION ALL
SELECT 'order_lines' AS table_name, 'fk_line_order' AS rule, 'fk' AS kind, CAST(count(*) FILTER (WHERE list_contains(violations, 'fk_line_order')) AS BIGINT) AS n_violations FROM lab_order_lines
UNION ALL
SELECT 'order_lines' AS table_name, 'fk_line_product' AS rule, 'fk' AS kind, CAST(count(*) FILTER (WHERE list_contains(violations, 'fk_line_product')) AS BIGINT) AS n_violations FROM lab_order_lines
UNION ALL
SELECT 'order_lines' AS table_name, 'ck_line_quantity_positive' AS rule, 'check' AS kind, CAST(count(*) FILTER (WHERE list_contains(violations, 'ck_line_quantity_positive')) AS BIGINT) AS n_violations FROM lab_order_lines
UNION ALL
SELECT 'order_lines' AS table_name, 'null:order_id' AS rule, 'null' AS kind, CAST(count(*) FILTER (WHERE list_contains(violations, 'null:order_id')) AS BIGINT) AS n_violations FROM lab_order_lines
UNION ALL
SELECT 'order_lines' AS table_name, 'null:product_id' AS rule, 'null' AS kind, CAST(count(*) FILTER (WHERE list_contains(violations, 'null:product_id')) AS BIGINT) AS n_violations FROM lab_order_lines
UNION ALL
SELECT 'order_lines' AS table_name, 'type:order_id' AS rule, 'type' AS kind, CAST(count(*) FILTER (WHERE list_contains(violations, 'type:order_id')) AS BIGINT) AS n_violations FROM lab_order_lines
UNION ALL
SELECT 'order_lines' AS table_name, 'type:product_id' AS rule, 'type' AS kind, CAST(count(*) FILTER (WHERE list_contains(violations, 'type:product_id')) AS BIGINT) AS n_violations FROM lab_order_lines
UNION ALL
SELECT 'custom_order_lines' AS table_name, 'pk_custom_order_lines' AS rule, 'pk' AS kind, CAST(count(*) AS BIGINT) AS n_violations FROM dup_custom_order_lines
UNION ALL
SELECT 'custom_order_lines' AS table_name, 'fk_custom_line_design' AS rule, 'fk' AS kind, CAST(count(*) FILTER (WHERE list_contains(violations, 'fk_custom_line_design')) AS BIGINT) AS n_violations FROM lab_custom_order_lines
UNION ALL
SELECT 'custom_order_lines' AS table_name, 'fk_custom_line_order' AS rule, 'fk' AS kind, CAST(count(*) FILTER (WHERE list_contains(violations, 'fk_custom_line_order')) AS BIGINT) AS n_violations FROM lab_custom_order_lines
UNION ALL
SELECT 'custom_order_lines' AS table_name, 'null:product_id' AS rule, 'null' AS kind, CAST(count(*) FILTER (WHERE list_contains(violations, 'null:product_id')) AS BIGINT) AS n_violations FROM lab_custom_order_lines
UNION ALL
SELECT 'custom_order_lines' AS table_name, 'null:size' AS rule, 'null' AS kind, CAST(count(*) FILTER (WHERE list_contains(violations, 'null:size')) AS BIGINT) AS n_violations FROM lab_custom_order_lines
UNION ALL
SELECT 'custom_order_lines' AS table_name, 'null:color' AS rule, 'null' AS kind, CAST(count(*) FILTER (WHERE list_contains(violations, 'null:color')) AS BIGINT) AS n_violations FROM lab_custom_order_lines
UNION ALL
SELECT 'custom_order_lines' AS table_name, 'null:order_id' AS rule, 'null' AS kind, CAST(count(*) FILTER (WHERE list_contains(violations, 'null:order_id')) AS BIGINT) AS n_violations FROM lab_custom_order_lines
UNION ALL
SELECT 'custom_order_lines' AS table_name, 'null:color_sole' AS rule, 'null' AS kind, CAST(count(*) FILTER (WHERE list_contains(violations, 'null:color_sole')) AS BIGINT) AS n_violations FROM lab_custom_order_lines
UNION ALL
SELECT 'custom_order_lines' AS table_name, 'null:color_tongue' AS rule, 'null' AS kind, CAST(count(*) FILTER (WHERE list_contains(violations, 'null:color_tongue')) AS BIGINT) AS n_violations FROM lab_custom_order_lines
UNION ALL
SELECT 'custom_order_lines' AS table_name, 'null:color_heel' AS rule, 'null' AS kind, CAST(count(*) FILTER (WHERE list_contains(violations, 'null:color_heel')) AS BIGINT) AS n_violations FROM lab_custom_order_lines
UNION ALL
SELECT 'custom_order_lines' AS table_name, 'length:color' AS rule, 'length' AS kind, CAST(count(*) FILTER (WHERE list_contains(violations, 'length:color')) AS BIGINT) AS n_violations FROM lab_custom_order_lines
UNION ALL
SELECT 'custom_order_lines' AS table_name, 'length:color_sole' AS rule, 'length' AS kind, CAST(count(*) FILTER (WHERE list_contains(violations, 'length:color_sole')) AS BIGINT) AS n_violations FROM lab_custom_order_lines
UNION ALL
SELECT 'custom_order_lines' AS table_name, 'length:color_tongue' AS rule, 'length' AS kind, CAST(count(*) FILTER (WHERE list_contains(violations, 'length:color_tongue')) AS BIGINT) AS n_violations FROM lab_custom_order_lines
UNION ALL
SELECT 'custom_order_lines' AS table_name, 'length:color_heel' AS rule, 'length' AS kind, CAST(count(*) FILTER (WHERE list_contains(violations, 'length:color_heel')) AS BIGINT) AS n_violations FROM lab_custom_order_lines
UNION ALL
SELECT 'custom_order_lines' AS table_name, 'type:product_id' AS rule, 'type' AS kind, CAST(count(*) FILTER (WHERE list_contains(violations, 'type:product_id')) AS BIGINT) AS n_violations FROM lab_custom_order_lines
UNION ALL
SELECT 'custom_order_lines' AS table_name, 'type:order_id' AS rule, 'type' AS kind, CAST(count(*) FILTER (WHERE list_contains(violations, 'type:order_id')) AS BIGINT) AS n_violations FROM lab_custom_order_lines
