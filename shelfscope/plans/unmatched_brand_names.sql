-- Brand spellings that match no brand of the feature table, and the spelling meant.
WITH spelled AS (
    SELECT 'purchase_lines' AS source_table, brand FROM purchase_lines
    UNION ALL SELECT 'brand_universe', brand FROM brand_universe
    UNION ALL SELECT 'market_sales', brand FROM market_sales
    UNION ALL SELECT 'predictions', brand FROM predictions
),
counted AS (
    SELECT source_table, brand, count(*) AS table_rows FROM spelled WHERE brand IS NOT NULL GROUP BY source_table, brand
),
meant AS (
    SELECT upper(regexp_replace(brand, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) AS k, min(brand) AS suggested_brand
    FROM brand_features GROUP BY k
)
SELECT c.source_table, c.brand, c.table_rows, m.suggested_brand
FROM counted c
LEFT JOIN meant m ON m.k = upper(regexp_replace(c.brand, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'))
WHERE c.brand NOT IN (SELECT brand FROM brand_features)
