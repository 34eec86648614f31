-- Universe categories crossed with universe quarters, marking listed pairs.
WITH grid AS (
    SELECT c.category, q.fis_quarter_id
    FROM (SELECT DISTINCT category FROM brand_universe) c
    CROSS JOIN (SELECT DISTINCT fis_quarter_id FROM brand_universe) q
)
SELECT g.category, g.fis_quarter_id,
       CASE WHEN EXISTS (SELECT 1 FROM brand_universe u
                         WHERE u.category = g.category AND u.fis_quarter_id = g.fis_quarter_id)
            THEN 1 ELSE 0 END AS listed
FROM grid g
