-- Primary-key values of countries (country) held by two or more rows.
WITH shop_countries AS (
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
