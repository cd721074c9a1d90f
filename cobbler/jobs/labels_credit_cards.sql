-- Every incoming credit_cards row with the sorted labels of the rules it breaks.
WITH m_credit_cards AS (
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
