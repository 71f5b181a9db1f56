WITH shares AS (
    SELECT site, pending,
           sum(pending) OVER () AS backlog,
           least(20 * pending // greatest(backlog, 1), 10) AS whole,
           20 * pending % greatest(backlog, 1) AS remainder
    FROM site_progress
), claims AS (
    SELECT site, row_number() OVER (ORDER BY turn, remainder DESC, site) AS place
    FROM shares, range(10) AS turns(turn)
    WHERE whole + turn < 10
), dealt AS (
    SELECT site, count(*) AS slots FROM claims WHERE place <= (SELECT 20 - sum(whole) FROM shares) GROUP BY site
)
SELECT site, pending, if(backlog = 0, 0, whole + coalesce(slots, 0))::INTEGER AS quota
FROM shares LEFT JOIN dealt USING (site)
