-- Primary-key values of customers (email) held by two or more rows.
WITH shop_customers AS (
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
