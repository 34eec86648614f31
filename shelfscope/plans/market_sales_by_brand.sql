-- Total market sales per brand.
WITH market AS (
    SELECT brand, coalesce(sum(total_us_sales), 0.0) AS total_us_sales
    FROM market_sales WHERE brand IS NOT NULL GROUP BY brand
)
SELECT * FROM market
