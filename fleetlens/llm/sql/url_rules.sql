WITH rules (verdict, host, path) AS (
    VALUES
        ('allow', 'com', '/'),
        ('block', 'example.com', '/en/'),
        ('allow', 'www.example.com', '/en/'),
        ('block', 'net', '/es/'),
        ('block', 'net', '/fr/')
),
parts AS (
    SELECT page_id, regexp_extract(coalesce(url, ''), '://([^/?#]*)([^?#]*)', ['host', 'path']) AS url FROM pages
),
urls AS (
    SELECT page_id, translate(url.host, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host, url.path
    FROM parts
)
SELECT
    urls.*,
    (
        SELECT arg_max(rules.host || rules.path, length(rules.host || rules.path))
        FROM rules
        WHERE ends_with('.' || urls.host, '.' || rules.host) AND starts_with(urls.path, rules.path)
    ) AS rule
FROM urls
