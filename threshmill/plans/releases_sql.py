"""DuckDB equivalent of the release job in `threshmill.plans.releases`."""

from threshmill.plans.intake_sql import MERGED_DOCUMENTS

RELEASE_CHANGES = f"""
    SELECT doc_id,
           CASE WHEN earlier.doc_id IS NULL THEN 'added'
                WHEN later.doc_id IS NULL THEN 'removed'
                WHEN [earlier.text, earlier.lang, earlier.source]
                     IS DISTINCT FROM [later.text, later.lang, later.source] THEN 'changed'
                ELSE 'unchanged' END AS status,
           later.text, later.lang, later.source
    FROM corpus_docs earlier FULL JOIN ({MERGED_DOCUMENTS}) later USING (doc_id)"""
