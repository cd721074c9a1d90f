-- Every incoming customers row with the sorted labels of the rules it breaks.
WITH m_customers AS (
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
