"""DuckDB equivalent of the curation job in `threshmill.plans.datasets`."""

from threshmill.plans.sensitive_sql import fully_masked, license_tags
from threshmill.plans.text_sql import (
    ngrams,
    normalized,
    rule_results,
    without_repeated_lines,
)

CURATED_CORPUS = f"""
    WITH tidy AS MATERIALIZED ({normalized("corpus_docs")}),
    cleaned AS MATERIALIZED ({without_repeated_lines("tidy")}),
    contaminated AS (
        SELECT doc_id FROM ({ngrams("cleaned", "doc_id", 13)})
        SEMI JOIN ({ngrams("eval_passages", "item_id", 13)}) USING (gram)),
    outcomes AS (
        SELECT doc_id, min(doc_id) OVER (PARTITION BY text) AS first_copy,
               CASE WHEN NOT keep THEN 'low_quality'
                    WHEN doc_id IN (SELECT doc_id FROM contaminated) THEN 'contaminated'
                    WHEN doc_id > first_copy THEN 'duplicate' ELSE 'kept' END AS outcome
        FROM cleaned JOIN ({rule_results("cleaned")}) USING (doc_id))
    SELECT doc_id, outcome, if(outcome = 'duplicate', first_copy, NULL) AS duplicate_of,
           if(outcome = 'kept', text, NULL) AS text,
           if(outcome = 'kept', licenses, NULL) AS licenses
    FROM outcomes
    JOIN ({fully_masked("cleaned")}) USING (doc_id)
    JOIN ({license_tags("cleaned")}) USING (doc_id)"""
