-- Per foreign key: the most frequent child key value and its share of rows with a key.
WITH m_fk_card_customer AS (
  SELECT
    card_number,
    TRY_CAST(owner_id AS INTEGER) AS owner_id,
    expiration,
    cvv,
    customer_email
  FROM credit_cards
),
c_fk_card_customer AS (SELECT concat_ws('|', lower(rtrim(customer_email))) AS top_key, count(*) AS n FROM m_fk_card_customer WHERE customer_email IS NOT NULL GROUP BY 1),
m_fk_order_card AS (
  SELECT
    TRY_CAST(order_id AS INTEGER) AS order_id,
    order_date,
    eta,
    CASE WHEN (CASE WHEN regexp_full_match(total_price, ' *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? *') THEN TRY_CAST(trim(total_price) AS DECIMAL(19,4)) END) BETWEEN -922337203685477.5808 AND 922337203685477.5807 THEN (CASE WHEN regexp_full_match(total_price, ' *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? *') THEN TRY_CAST(trim(total_price) AS DECIMAL(19,4)) END) END AS total_price,
    card_number,
    use_coupon
  FROM shop_orders
),
c_fk_order_card AS (SELECT concat_ws('|', lower(rtrim(card_number))) AS top_key, count(*) AS n FROM m_fk_order_card WHERE card_number IS NOT NULL GROUP BY 1),
m_fk_line_order AS (
  SELECT
    TRY_CAST(order_id AS INTEGER) AS order_id,
    TRY_CAST(product_id AS INTEGER) AS product_id,
    quantity
  FROM order_lines
),
c_fk_line_order AS (SELECT concat_ws('|', CAST(order_id AS VARCHAR)) AS top_key, count(*) AS n FROM m_fk_line_order WHERE order_id IS NOT NULL GROUP BY 1),
m_fk_line_product AS (
  SELECT
    TRY_CAST(order_id AS INTEGER) AS order_id,
    TRY_CAST(product_id AS INTEGER) AS product_id,
    quantity
  FROM order_lines
),
c_fk_line_product AS (SELECT concat_ws('|', CAST(product_id AS VARCHAR)) AS top_key, count(*) AS n FROM m_fk_line_product WHERE product_id IS NOT NULL GROUP BY 1),
m_fk_version_product AS (
  SELECT
    TRY_CAST(product_id AS INTEGER) AS product_id,
    size,
    color,
    price
  FROM versions
),
c_fk_version_product AS (SELECT concat_ws('|', CAST(product_id AS VARCHAR)) AS top_key, count(*) AS n FROM m_fk_version_product WHERE product_id IS NOT NULL GROUP BY 1),
m_fk_design_version AS (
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
c_fk_design_version AS (SELECT concat_ws('|', CAST(product_id AS VARCHAR), CAST(size AS VARCHAR), lower(rtrim(color))) AS top_key, count(*) AS n FROM m_fk_design_version WHERE product_id IS NOT NULL AND size IS NOT NULL AND color IS NOT NULL GROUP BY 1),
m_fk_interest_customer AS (
  SELECT
    email,
    TRY_CAST(product_id AS INTEGER) AS product_id,
    size,
    color
  FROM interests
),
c_fk_interest_customer AS (SELECT concat_ws('|', lower(rtrim(email))) AS top_key, count(*) AS n FROM m_fk_interest_customer WHERE email IS NOT NULL GROUP BY 1),
m_fk_interest_version AS (
  SELECT
    email,
    TRY_CAST(product_id AS INTEGER) AS product_id,
    size,
    color
  FROM interests
),
c_fk_interest_version AS (SELECT concat_ws('|', CAST(product_id AS VARCHAR), CAST(size AS VARCHAR), lower(rtrim(color))) AS top_key, count(*) AS n FROM m_fk_interest_version WHERE product_id IS NOT NULL AND size IS NOT NULL AND color IS NOT NULL GROUP BY 1),
m_fk_custom_line_design AS (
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
c_fk_custom_line_design AS (SELECT concat_ws('|', CAST(product_id AS VARCHAR), CAST(size AS VARCHAR), lower(rtrim(color)), lower(rtrim(color_sole)), lower(rtrim(color_tongue)), lower(rtrim(color_heel))) AS top_key, count(*) AS n FROM m_fk_custom_line_design WHERE product_id IS NOT NULL AND size IS NOT NULL AND color IS NOT NULL AND color_sole IS NOT NULL AND color_tongue IS NOT NULL AND color_heel IS NOT NULL GROUP BY 1),
m_fk_custom_line_order AS (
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
c_fk_custom_line_order AS (SELECT concat_ws('|', CAST(order_id AS VARCHAR)) AS top_key, count(*) AS n FROM m_fk_custom_line_order WHERE order_id IS NOT NULL GROUP BY 1),
m_fk_customer_country AS (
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
c_fk_customer_country AS (SELECT concat_ws('|', lower(rtrim(address_country))) AS top_key, count(*) AS n FROM m_fk_customer_country WHERE address_country IS NOT NULL GROUP BY 1),
m_fk_customer_currency AS (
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
c_fk_customer_currency AS (SELECT concat_ws('|', lower(rtrim(currency))) AS top_key, count(*) AS n FROM m_fk_customer_currency WHERE currency IS NOT NULL GROUP BY 1),
m_fk_product_category AS (
  SELECT
    TRY_CAST(product_id AS INTEGER) AS product_id,
    name,
    category
  FROM products
),
c_fk_product_category AS (SELECT concat_ws('|', lower(rtrim(category))) AS top_key, count(*) AS n FROM m_fk_product_category WHERE category IS NOT NULL GROUP BY 1),
m_fk_version_size AS (
  SELECT
    TRY_CAST(product_id AS INTEGER) AS product_id,
    size,
    color,
    price
  FROM versions
),
c_fk_version_size AS (SELECT concat_ws('|', CAST(size AS VARCHAR)) AS top_key, count(*) AS n FROM m_fk_version_size WHERE size IS NOT NULL GROUP BY 1)
SELECT 'fk_card_customer' AS fk, 'credit_cards' AS table_name, top.top_key, CAST(top.n AS BIGINT) AS n_rows, CAST(top.n AS DOUBLE) / (SELECT sum(n) FROM c_fk_card_customer) AS share FROM (SELECT top_key, n FROM c_fk_card_customer ORDER BY n DESC, top_key ASC LIMIT 1) top
UNION ALL
SELECT 'fk_order_card' AS fk, 'orders' AS table_name, top.top_key, CAST(top.n AS BIGINT) AS n_rows, CAST(top.n AS DOUBLE) / (SELECT sum(n) FROM c_fk_order_card) AS share FROM (SELECT top_key, n FROM c_fk_order_card ORDER BY n DESC, top_key ASC LIMIT 1) top
UNION ALL
SELECT 'fk_line_order' AS fk, 'order_lines' AS table_name, top.top_key, CAST(top.n AS BIGINT) AS n_rows, CAST(top.n AS DOUBLE) / (SELECT sum(n) FROM c_fk_line_order) AS share FROM (SELECT top_key, n FROM c_fk_line_order ORDER BY n DESC, top_key ASC LIMIT 1) top
UNION ALL
SELECT 'fk_line_product' AS fk, 'order_lines' AS table_name, top.top_key, CAST(top.n AS BIGINT) AS n_rows, CAST(top.n AS DOUBLE) / (SELECT sum(n) FROM c_fk_line_product) AS share FROM (SELECT top_key, n FROM c_fk_line_product ORDER BY n DESC, top_key ASC LIMIT 1) top
UNION ALL
SELECT 'fk_version_product' AS fk, 'versions' AS table_name, top.top_key, CAST(top.n AS BIGINT) AS n_rows, CAST(top.n AS DOUBLE) / (SELECT sum(n) FROM c_fk_version_product) AS share FROM (SELECT top_key, n FROM c_fk_version_product ORDER BY n DESC, top_key ASC LIMIT 1) top
UNION ALL
SELECT 'fk_design_version' AS fk, 'custom_designs' AS table_name, top.top_key, CAST(top.n AS BIGINT) AS n_rows, CAST(top.n AS DOUBLE) / (SELECT sum(n) FROM c_fk_design_version) AS share FROM (SELECT top_key, n FROM c_fk_design_version ORDER BY n DESC, top_key ASC LIMIT 1) top
UNION ALL
SELECT 'fk_interest_customer' AS fk, 'interests' AS table_name, top.top_key, CAST(top.n AS BIGINT) AS n_rows, CAST(top.n AS DOUBLE) / (SELECT sum(n) FROM c_fk_interest_customer) AS share FROM (SELECT top_key, n FROM c_fk_interest_customer ORDER BY n DESC, top_key ASC LIMIT 1) top
UNION ALL
SELECT 'fk_interest_version' AS fk, 'interests' AS table_name, top.top_key, CAST(top.n AS BIGINT) AS n_rows, CAST(top.n AS DOUBLE) / (SELECT sum(n) FROM c_fk_interest_version) AS share FROM (SELECT top_key, n FROM c_fk_interest_version ORDER BY n DESC, top_key ASC LIMIT 1) top
UNION ALL
SELECT 'fk_custom_line_design' AS fk, 'custom_order_lines' AS table_name, top.top_key, CAST(top.n AS BIGINT) AS n_rows, CAST(top.n AS DOUBLE) / (SELECT sum(n) FROM c_fk_custom_line_design) AS share FROM (SELECT top_key, n FROM c_fk_custom_line_design ORDER BY n DESC, top_key ASC LIMIT 1) top
UNION ALL
SELECT 'fk_custom_line_order' AS fk, 'custom_order_lines' AS table_name, top.top_key, CAST(top.n AS BIGINT) AS n_rows, CAST(top.n AS DOUBLE) / (SELECT sum(n) FROM c_fk_custom_line_order) AS share FROM (SELECT top_key, n FROM c_fk_custom_line_order ORDER BY n DESC, top_key ASC LIMIT 1) top
UNION ALL
SELECT 'fk_customer_country' AS fk, 'customers' AS table_name, top.top_key, CAST(top.n AS BIGINT) AS n_rows, CAST(top.n AS DOUBLE) / (SELECT sum(n) FROM c_fk_customer_country) AS share FROM (SELECT top_key, n FROM c_fk_customer_country ORDER BY n DESC, top_key ASC LIMIT 1) top
UNION ALL
SELECT 'fk_customer_currency' AS fk, 'customers' AS table_name, top.top_key, CAST(top.n AS BIGINT) AS n_rows, CAST(top.n AS DOUBLE) / (SELECT sum(n) FROM c_fk_customer_currency) AS share FROM (SELECT top_key, n FROM c_fk_customer_currency ORDER BY n DESC, top_key ASC LIMIT 1) top
UNION ALL
SELECT 'fk_product_category' AS fk, 'products' AS table_name, top.top_key, CAST(top.n AS BIGINT) AS n_rows, CAST(top.n AS DOUBLE) / (SELECT sum(n) FROM c_fk_product_category) AS share FROM (SELECT top_key, n FROM c_fk_product_category ORDER BY n DESC, top_key ASC LIMIT 1) top
UNION ALL
SELECT 'fk_version_size' AS fk, 'versions' AS table_name, top.top_key, CAST(top.n AS BIGINT) AS n_rows, CAST(top.n AS DOUBLE) / (SELECT sum(n) FROM c_fk_version_size) AS share FROM (SELECT top_key, n FROM c_fk_version_size ORDER BY n DESC, top_key ASC LIMIT 1) top
