-- Every allowed-value row of the four lists with the sorted labels of the rules it breaks.
WITH r AS (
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
