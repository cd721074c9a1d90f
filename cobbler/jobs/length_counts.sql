-- Per model text column: rows wider than the column in bytes, and the widest.
WITH shop_countries AS (
  SELECT
    code AS country
  FROM lookup_values
  WHERE lookup = 'country'
),
shop_currencies AS (
  SELECT
    code AS currency
  FROM lookup_values
  WHERE lookup = 'currency'
),
shop_categories AS (
  SELECT
    code AS category
  FROM lookup_values
  WHERE lookup = 'category'
),
shop_customers AS (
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
shop_products AS (
  SELECT
    TRY_CAST(product_id AS INTEGER) AS product_id,
    name,
    category
  FROM products
),
shop_credit_cards AS (
  SELECT
    card_number,
    TRY_CAST(owner_id AS INTEGER) AS owner_id,
    expiration,
    cvv,
    customer_email
  FROM credit_cards
),
shop_versions AS (
  SELECT
    TRY_CAST(product_id AS INTEGER) AS product_id,
    size,
    color,
    price
  FROM versions
),
shop_orders AS (
  SELECT
    TRY_CAST(order_id AS INTEGER) AS order_id,
    order_date,
    eta,
    CASE WHEN (CASE WHEN regexp_full_match(total_price, ' *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? *') THEN TRY_CAST(trim(total_price) AS DECIMAL(19,4)) END) BETWEEN -922337203685477.5808 AND 922337203685477.5807 THEN (CASE WHEN regexp_full_match(total_price, ' *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? *') THEN TRY_CAST(trim(total_price) AS DECIMAL(19,4)) END) END AS total_price,
    card_number,
    use_coupon
  FROM shop_orders
),
shop_custom_designs AS (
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
shop_interests AS (
  SELECT
    email,
    TRY_CAST(product_id AS INTEGER) AS product_id,
    size,
    color
  FROM interests
),
shop_custom_order_lines AS (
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
SELECT 'countries' AS table_name, 'country' AS column_name, CAST(count(*) FILTER (WHERE strlen(rtrim(country)) > 20) AS BIGINT) AS n_rows, CAST(max(strlen(rtrim(country))) FILTER (WHERE strlen(rtrim(country)) > 20) AS INTEGER) AS max_bytes FROM shop_countries
UNION ALL
SELECT 'currencies' AS table_name, 'currency' AS column_name, CAST(count(*) FILTER (WHERE strlen(rtrim(currency)) > 20) AS BIGINT) AS n_rows, CAST(max(strlen(rtrim(currency))) FILTER (WHERE strlen(rtrim(currency)) > 20) AS INTEGER) AS max_bytes FROM shop_currencies
UNION ALL
SELECT 'categories' AS table_name, 'category' AS column_name, CAST(count(*) FILTER (WHERE strlen(rtrim(category)) > 30) AS BIGINT) AS n_rows, CAST(max(strlen(rtrim(category))) FILTER (WHERE strlen(rtrim(category)) > 30) AS INTEGER) AS max_bytes FROM shop_categories
UNION ALL
SELECT 'customers' AS table_name, 'email' AS column_name, CAST(count(*) FILTER (WHERE strlen(rtrim(email)) > 50) AS BIGINT) AS n_rows, CAST(max(strlen(rtrim(email))) FILTER (WHERE strlen(rtrim(email)) > 50) AS INTEGER) AS max_bytes FROM shop_customers
UNION ALL
SELECT 'customers' AS table_name, 'password' AS column_name, CAST(count(*) FILTER (WHERE strlen(rtrim(password)) > 20) AS BIGINT) AS n_rows, CAST(max(strlen(rtrim(password))) FILTER (WHERE strlen(rtrim(password)) > 20) AS INTEGER) AS max_bytes FROM shop_customers
UNION ALL
SELECT 'customers' AS table_name, 'address_country' AS column_name, CAST(count(*) FILTER (WHERE strlen(rtrim(address_country)) > 20) AS BIGINT) AS n_rows, CAST(max(strlen(rtrim(address_country))) FILTER (WHERE strlen(rtrim(address_country)) > 20) AS INTEGER) AS max_bytes FROM shop_customers
UNION ALL
SELECT 'customers' AS table_name, 'address_city' AS column_name, CAST(count(*) FILTER (WHERE strlen(rtrim(address_city)) > 50) AS BIGINT) AS n_rows, CAST(max(strlen(rtrim(address_city))) FILTER (WHERE strlen(rtrim(address_city)) > 50) AS INTEGER) AS max_bytes FROM shop_customers
UNION ALL
SELECT 'customers' AS table_name, 'address_postal_code' AS column_name, CAST(count(*) FILTER (WHERE strlen(rtrim(address_postal_code)) > 20) AS BIGINT) AS n_rows, CAST(max(strlen(rtrim(address_postal_code))) FILTER (WHERE strlen(rtrim(address_postal_code)) > 20) AS INTEGER) AS max_bytes FROM shop_customers
UNION ALL
SELECT 'customers' AS table_name, 'currency' AS column_name, CAST(count(*) FILTER (WHERE strlen(rtrim(currency)) > 20) AS BIGINT) AS n_rows, CAST(max(strlen(rtrim(currency))) FILTER (WHERE strlen(rtrim(currency)) > 20) AS INTEGER) AS max_bytes FROM shop_customers
UNION ALL
SELECT 'products' AS table_name, 'name' AS column_name, CAST(count(*) FILTER (WHERE strlen(rtrim(name)) > 30) AS BIGINT) AS n_rows, CAST(max(strlen(rtrim(name))) FILTER (WHERE strlen(rtrim(name)) > 30) AS INTEGER) AS max_bytes FROM shop_products
UNION ALL
SELECT 'products' AS table_name, 'category' AS column_name, CAST(count(*) FILTER (WHERE strlen(rtrim(category)) > 30) AS BIGINT) AS n_rows, CAST(max(strlen(rtrim(category))) FILTER (WHERE strlen(rtrim(category)) > 30) AS INTEGER) AS max_bytes FROM shop_products
UNION ALL
SELECT 'credit_cards' AS table_name, 'card_number' AS column_name, CAST(count(*) FILTER (WHERE strlen(rtrim(card_number)) > 20) AS BIGINT) AS n_rows, CAST(max(strlen(rtrim(card_number))) FILTER (WHERE strlen(rtrim(card_number)) > 20) AS INTEGER) AS max_bytes FROM shop_credit_cards
UNION ALL
SELECT 'credit_cards' AS table_name, 'customer_email' AS column_name, CAST(count(*) FILTER (WHERE strlen(rtrim(customer_email)) > 50) AS BIGINT) AS n_rows, CAST(max(strlen(rtrim(customer_email))) FILTER (WHERE strlen(rtrim(customer_email)) > 50) AS INTEGER) AS max_bytes FROM shop_credit_cards
UNION ALL
SELECT 'versions' AS table_name, 'color' AS column_name, CAST(count(*) FILTER (WHERE strlen(rtrim(color)) > 20) AS BIGINT) AS n_rows, CAST(max(strlen(rtrim(color))) FILTER (WHERE strlen(rtrim(color)) > 20) AS INTEGER) AS max_bytes FROM shop_versions
UNION ALL
SELECT 'orders' AS table_name, 'card_number' AS column_name, CAST(count(*) FILTER (WHERE strlen(rtrim(card_number)) > 20) AS BIGINT) AS n_rows, CAST(max(strlen(rtrim(card_number))) FILTER (WHERE strlen(rtrim(card_number)) > 20) AS INTEGER) AS max_bytes FROM shop_orders
UNION ALL
SELECT 'custom_designs' AS table_name, 'color' AS column_name, CAST(count(*) FILTER (WHERE strlen(rtrim(color)) > 20) AS BIGINT) AS n_rows, CAST(max(strlen(rtrim(color))) FILTER (WHERE strlen(rtrim(color)) > 20) AS INTEGER) AS max_bytes FROM shop_custom_designs
UNION ALL
SELECT 'custom_designs' AS table_name, 'material' AS column_name, CAST(count(*) FILTER (WHERE strlen(rtrim(material)) > 30) AS BIGINT) AS n_rows, CAST(max(strlen(rtrim(material))) FILTER (WHERE strlen(rtrim(material)) > 30) AS INTEGER) AS max_bytes FROM shop_custom_designs
UNION ALL
SELECT 'custom_designs' AS table_name, 'color_sole' AS column_name, CAST(count(*) FILTER (WHERE strlen(rtrim(color_sole)) > 20) AS BIGINT) AS n_rows, CAST(max(strlen(rtrim(color_sole))) FILTER (WHERE strlen(rtrim(color_sole)) > 20) AS INTEGER) AS max_bytes FROM shop_custom_designs
UNION ALL
SELECT 'custom_designs' AS table_name, 'color_tongue' AS column_name, CAST(count(*) FILTER (WHERE strlen(rtrim(color_tongue)) > 20) AS BIGINT) AS n_rows, CAST(max(strlen(rtrim(color_tongue))) FILTER (WHERE strlen(rtrim(color_tongue)) > 20) AS INTEGER) AS max_bytes FROM shop_custom_designs
UNION ALL
SELECT 'custom_designs' AS table_name, 'color_heel' AS column_name, CAST(count(*) FILTER (WHERE strlen(rtrim(color_heel)) > 20) AS BIGINT) AS n_rows, CAST(max(strlen(rtrim(color_heel))) FILTER (WHERE strlen(rtrim(color_heel)) > 20) AS INTEGER) AS max_bytes FROM shop_custom_designs
UNION ALL
SELECT 'custom_designs' AS table_name, 'personalization' AS column_name, CAST(count(*) FILTER (WHERE strlen(rtrim(personalization)) > 50) AS BIGINT) AS n_rows, CAST(max(strlen(rtrim(personalization))) FILTER (WHERE strlen(rtrim(personalization)) > 50) AS INTEGER) AS max_bytes FROM shop_custom_designs
UNION ALL
SELECT 'interests' AS table_name, 'email' AS column_name, CAST(count(*) FILTER (WHERE strlen(rtrim(email)) > 50) AS BIGINT) AS n_rows, CAST(max(strlen(rtrim(email))) FILTER (WHERE strlen(rtrim(email)) > 50) AS INTEGER) AS max_bytes FROM shop_interests
UNION ALL
SELECT 'interests' AS table_name, 'color' AS column_name, CAST(count(*) FILTER (WHERE strlen(rtrim(color)) > 20) AS BIGINT) AS n_rows, CAST(max(strlen(rtrim(color))) FILTER (WHERE strlen(rtrim(color)) > 20) AS INTEGER) AS max_bytes FROM shop_interests
UNION ALL
SELECT 'custom_order_lines' AS table_name, 'color' AS column_name, CAST(count(*) FILTER (WHERE strlen(rtrim(color)) > 20) AS BIGINT) AS n_rows, CAST(max(strlen(rtrim(color))) FILTER (WHERE strlen(rtrim(color)) > 20) AS INTEGER) AS max_bytes FROM shop_custom_order_lines
UNION ALL
SELECT 'custom_order_lines' AS table_name, 'color_sole' AS column_name, CAST(count(*) FILTER (WHERE strlen(rtrim(color_sole)) > 20) AS BIGINT) AS n_rows, CAST(max(strlen(rtrim(color_sole))) FILTER (WHERE strlen(rtrim(color_sole)) > 20) AS INTEGER) AS max_bytes FROM shop_custom_order_lines
UNION ALL
SELECT 'custom_order_lines' AS table_name, 'color_tongue' AS column_name, CAST(count(*) FILTER (WHERE strlen(rtrim(color_tongue)) > 20) AS BIGINT) AS n_rows, CAST(max(strlen(rtrim(color_tongue))) FILTER (WHERE strlen(rtrim(color_tongue)) > 20) AS INTEGER) AS max_bytes FROM shop_custom_order_lines
UNION ALL
SELECT 'custom_order_lines' AS table_name, 'color_heel' AS column_name, CAST(count(*) FILTER (WHERE strlen(rtrim(color_heel)) > 20) AS BIGINT) AS n_rows, CAST(max(strlen(rtrim(color_heel))) FILTER (WHERE strlen(rtrim(color_heel)) > 20) AS INTEGER) AS max_bytes FROM shop_custom_order_lines
