-- Primary-key values of currencies (currency) held by two or more rows.
WITH shop_currencies AS (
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
