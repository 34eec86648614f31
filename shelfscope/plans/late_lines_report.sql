-- Per fiscal quarter: usable lines, and lines and spend loaded after the quarter closed.
WITH lines AS (
    SELECT DISTINCT * FROM purchase_lines
    WHERE hshd_id IS NOT NULL AND transaction_fid IS NOT NULL
),
closes AS (
    SELECT fis_quarter_id,
           CAST(max(week_end) + INTERVAL 1 DAY AS TIMESTAMP) AT TIME ZONE 'UTC' AS closed_at
    FROM fiscal_calendar GROUP BY fis_quarter_id
)
SELECT l.fis_quarter_id,
       count(*) AS lines,
       count(*) FILTER (WHERE l.loaded_at >= c.closed_at) AS late_lines,
       coalesce(sum(l.net_spend_amt) FILTER (WHERE l.loaded_at >= c.closed_at), 0) AS late_spend,
       CAST(floor(date_diff('second', any_value(c.closed_at),
                            max(l.loaded_at) FILTER (WHERE l.loaded_at >= c.closed_at)) / 86400.0) AS INTEGER)
           AS max_delay_days
FROM lines l LEFT JOIN closes c USING (fis_quarter_id)
GROUP BY l.fis_quarter_id
