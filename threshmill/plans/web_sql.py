"""DuckDB equivalents of the URL jobs in `threshmill.plans.web`."""

PAGES_WITH_CANONICAL_URL = r"""
    SELECT * EXCLUDE (part, query),
           lower(part.scheme) || '://' || host
           || if(lower(part.scheme) || part.port IN ('http:80', 'https:443'), '', part.port)
           || if(part.path = '', '/', part.path)
           || if(query <> '', '?' || query, '') AS canonical_url
    FROM (
        SELECT *, nullif(rtrim(lower(part.host), '.'), '') AS host,
               array_to_string(list_sort([
                   piece FOR piece IN string_split(part.query[2:], '&')
                   IF piece <> '' AND lower(split_part(piece, '=', 1)) <> 'ref'
                      AND NOT starts_with(lower(piece), 'utm_')]), '&') AS query
        FROM (
            SELECT *, regexp_extract(
                if(regexp_matches(trim(url, ' '), '[\t-\r ]'), '', trim(url, ' ')),
                '^([hH][tT][tT][pP][sS]?)://(?:[^/?#@]*@)?([A-Za-z0-9-][A-Za-z0-9.-]*)'
                || '(:\d+|)(/[^?#]*|)(\?[^#]*|)(?:#.*)?$',
                ['scheme', 'host', 'port', 'path', 'query']) AS part
            FROM crawl_pages))"""

_SCREENED_PAGES = f"""
    SELECT *, EXISTS (
        SELECT 1 FROM (SELECT rtrim(lower(trim(host, ' ')), '.') AS entry FROM blocked_hosts)
        WHERE entry <> '' AND ends_with('.' || page.host, '.' || entry)) AS blocked
    FROM ({PAGES_WITH_CANONICAL_URL}) page"""

CANONICAL_URLS = (
    f"SELECT page_id, host, canonical_url FROM ({PAGES_WITH_CANONICAL_URL})"
)

UNBLOCKED_PAGES = (
    f"SELECT page_id, url, host FROM ({_SCREENED_PAGES}) WHERE NOT blocked"
)

HOST_TOTALS = f"""
    SELECT host, count(*) AS n_fetches, count(DISTINCT canonical_url) AS n_urls,
           count(html) FILTER (http_status = 200) AS n_good,
           count(DISTINCT html) FILTER (http_status = 200) AS n_bodies,
           max(fetched_at) AS last_fetched_at, bool_or(blocked) AS blocked
    FROM ({_SCREENED_PAGES})
    GROUP BY host"""
