-- Per converted column: rows whose raw value cannot be read as the model type.
WITH conf_sizes AS (
  SELECT
    CASE WHEN regexp_full_match(code, ' *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? *') THEN TRY_CAST(trim(code) AS DECIMAL(10,2)) END AS size
  FROM lookup_values
  WHERE lookup = 'size'
),
conf_customers AS (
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
conf_products AS (
  SELECT
    TRY_CAST(product_id AS INTEGER) AS product_id,
    name,
    category
  FROM products
),
conf_credit_cards AS (
  SELECT
    card_number,
    TRY_CAST(owner_id AS INTEGER) AS owner_id,
    expiration,
    cvv,
    customer_email
  FROM credit_cards
),
conf_versions AS (
  SELECT
    TRY_CAST(product_id AS INTEGER) AS product_id,
    size,
    color,
    price
  FROM versions
),
conf_orders AS (
  SELECT
    TRY_CAST(order_id AS INTEGER) AS order_id,
    order_date,
    eta,
    CASE WHEN (CASE WHEN regexp_full_match(total_price, ' *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? *') THEN TRY_CAST(trim(total_price) AS DECIMAL(19,4)) END) BETWEEN -922337203685477.5808 AND 922337203685477.5807 THEN (CASE WHEN regexp_full_match(total_price, ' *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? *') THEN TRY_CAST(trim(total_price) AS DECIMAL(19,4)) END) END AS total_price,
    card_number,
    use_coupon
  FROM shop_orders
),
conf_custom_designs AS (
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
conf_interests AS (
  SELECT
    email,
    TRY_CAST(product_id AS INTEGER) AS product_id,
    size,
    color
  FROM interests
),
conf_order_lines AS (
  SELECT
    TRY_CAST(order_id AS INTEGER) AS order_id,
    TRY_CAST(product_id AS INTEGER) AS product_id,
    quantity
  FROM order_lines
),
conf_custom_order_lines AS (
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
SELECT 'sizes' AS table_name, 'size' AS column_name, CAST(count(*) FILTER (WHERE raw_v IS NOT NULL AND conf_v IS NULL) AS BIGINT) AS n_rows FROM (SELECT code AS raw_v, CASE WHEN regexp_full_match(code, ' *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? *') THEN TRY_CAST(trim(code) AS DECIMAL(10,2)) END AS conf_v FROM lookup_values WHERE lookup = 'size')
UNION ALL
SELECT 'customers' AS table_name, 'birthdate' AS column_name, CAST(count(*) FILTER (WHERE raw_v IS NOT NULL AND conf_v IS NULL) AS BIGINT) AS n_rows FROM (SELECT birthdate AS raw_v, CASE WHEN regexp_full_match(birthdate, ' *[0-9]{4}-[0-9]{2}-[0-9]{2} *') AND substr(trim(birthdate), 1, 4) <> '0000' THEN TRY_CAST(trim(birthdate) AS DATE) END AS conf_v FROM customers)
UNION ALL
SELECT 'products' AS table_name, 'product_id' AS column_name, CAST(count(*) FILTER (WHERE raw_v IS NOT NULL AND conf_v IS NULL) AS BIGINT) AS n_rows FROM (SELECT product_id AS raw_v, TRY_CAST(product_id AS INTEGER) AS conf_v FROM products)
UNION ALL
SELECT 'credit_cards' AS table_name, 'owner_id' AS column_name, CAST(count(*) FILTER (WHERE raw_v IS NOT NULL AND conf_v IS NULL) AS BIGINT) AS n_rows FROM (SELECT owner_id AS raw_v, TRY_CAST(owner_id AS INTEGER) AS conf_v FROM credit_cards)
UNION ALL
SELECT 'versions' AS table_name, 'product_id' AS column_name, CAST(count(*) FILTER (WHERE raw_v IS NOT NULL AND conf_v IS NULL) AS BIGINT) AS n_rows FROM (SELECT product_id AS raw_v, TRY_CAST(product_id AS INTEGER) AS conf_v FROM versions)
UNION ALL
SELECT 'orders' AS table_name, 'order_id' AS column_name, CAST(count(*) FILTER (WHERE raw_v IS NOT NULL AND conf_v IS NULL) AS BIGINT) AS n_rows FROM (SELECT order_id AS raw_v, TRY_CAST(order_id AS INTEGER) AS conf_v FROM shop_orders)
UNION ALL
SELECT 'orders' AS table_name, 'total_price' AS column_name, CAST(count(*) FILTER (WHERE raw_v IS NOT NULL AND conf_v IS NULL) AS BIGINT) AS n_rows FROM (SELECT total_price AS raw_v, CASE WHEN (CASE WHEN regexp_full_match(total_price, ' *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? *') THEN TRY_CAST(trim(total_price) AS DECIMAL(19,4)) END) BETWEEN -922337203685477.5808 AND 922337203685477.5807 THEN (CASE WHEN regexp_full_match(total_price, ' *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? *') THEN TRY_CAST(trim(total_price) AS DECIMAL(19,4)) END) END AS conf_v FROM shop_orders)
UNION ALL
SELECT 'custom_designs' AS table_name, 'product_id' AS column_name, CAST(count(*) FILTER (WHERE raw_v IS NOT NULL AND conf_v IS NULL) AS BIGINT) AS n_rows FROM (SELECT product_id AS raw_v, TRY_CAST(product_id AS INTEGER) AS conf_v FROM custom_designs)
UNION ALL
SELECT 'interests' AS table_name, 'product_id' AS column_name, CAST(count(*) FILTER (WHERE raw_v IS NOT NULL AND conf_v IS NULL) AS BIGINT) AS n_rows FROM (SELECT product_id AS raw_v, TRY_CAST(product_id AS INTEGER) AS conf_v FROM interests)
UNION ALL
SELECT 'order_lines' AS table_name, 'order_id' AS column_name, CAST(count(*) FILTER (WHERE raw_v IS NOT NULL AND conf_v IS NULL) AS BIGINT) AS n_rows FROM (SELECT order_id AS raw_v, TRY_CAST(order_id AS INTEGER) AS conf_v FROM order_lines)
UNION ALL
SELECT 'order_lines' AS table_name, 'product_id' AS column_name, CAST(count(*) FILTER (WHERE raw_v IS NOT NULL AND conf_v IS NULL) AS BIGINT) AS n_rows FROM (SELECT product_id AS raw_v, TRY_CAST(product_id AS INTEGER) AS conf_v FROM order_lines)
UNION ALL
SELECT 'custom_order_lines' AS table_name, 'product_id' AS column_name, CAST(count(*) FILTER (WHERE raw_v IS NOT NULL AND conf_v IS NULL) AS BIGINT) AS n_rows FROM (SELECT product_id AS raw_v, TRY_CAST(product_id AS INTEGER) AS conf_v FROM custom_order_lines)
UNION ALL
SELECT 'custom_order_lines' AS table_name, 'order_id' AS column_name, CAST(count(*) FILTER (WHERE raw_v IS NOT NULL AND conf_v IS NULL) AS BIGINT) AS n_rows FROM (SELECT order_id AS raw_v, TRY_CAST(order_id AS INTEGER) AS conf_v FROM custom_order_lines)
