-- The first 1000 admitted frontier items by priority, depth, discovery time and url.
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY url ORDER BY discovered_at, depth, priority, domain) AS rn
    FROM frontier
), admitted AS (
    SELECT url, priority, depth, domain, discovered_at FROM ranked
    WHERE rn = 1 AND url NOT IN (SELECT url FROM seen_urls)
)
SELECT * FROM (
    SELECT row_number() OVER (ORDER BY priority, depth, discovered_at, url)::BIGINT AS rank,
           url, priority, depth, domain, discovered_at
    FROM admitted) WHERE rank <= 1000
