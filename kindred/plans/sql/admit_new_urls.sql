-- One frontier row per exact url (earliest arrival wins), urls already seen dropped.
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY url ORDER BY discovered_at, depth, priority, domain) AS rn
    FROM frontier)
SELECT url, priority, depth, domain, discovered_at FROM ranked
WHERE rn = 1 AND url NOT IN (SELECT url FROM seen_urls)
