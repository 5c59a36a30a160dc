"""DuckDB equivalents of the table-based jobs in `threshmill.plans.intake`."""

from threshmill.plans.web_sql import PAGES_WITH_CANONICAL_URL

DELIVERY_TOTALS = """
    SELECT source,
           CASE WHEN coalesce(text, '') = '' THEN 'no_text'
                WHEN n_chars IS DISTINCT FROM length(text) THEN 'wrong_length'
                ELSE 'accepted' END AS status,
           count(*) AS n_docs, coalesce(sum(length(text)), 0)::BIGINT AS total_chars
    FROM documents
    GROUP BY ALL"""

MERGED_DOCUMENTS = """
    WITH winners AS (
        SELECT * FROM doc_changes
        WHERE doc_id IS NOT NULL AND op IN ('upsert', 'delete')
        QUALIFY row_number() OVER (PARTITION BY doc_id ORDER BY changed_at DESC, change_id DESC) = 1
    )
    SELECT doc_id, text, lang, source, change_id FROM winners WHERE op = 'upsert'
    UNION ALL
    SELECT doc_id, text, lang, source, NULL FROM corpus_docs ANTI JOIN winners USING (doc_id)"""

LATEST_PAGES = f"""
    SELECT canonical_url, min(fetched_at) AS first_fetched_at, max(fetched_at) AS last_fetched_at,
           last(page_id ORDER BY fetched_at, page_id) FILTER (good) AS page_id,
           last(length(html) ORDER BY fetched_at, page_id) FILTER (good) AS html_chars
    FROM (SELECT *, http_status = 200 AND html IS NOT NULL AS good FROM ({PAGES_WITH_CANONICAL_URL}))
    WHERE canonical_url IS NOT NULL
    GROUP BY canonical_url"""
