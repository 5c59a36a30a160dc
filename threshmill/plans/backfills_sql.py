"""Batch DuckDB queries for the expected final output of the `threshmill.plans.backfills` jobs."""

from threshmill.plans.activity_sql import (
    DISTINCT_EVENTS,
    TOTALS_AGGREGATES,
    last_views,
    sessions,
    sliding_totals,
)
from threshmill.plans.intake_sql import MERGED_DOCUMENTS
from threshmill.plans.sensitive_sql import fully_masked
from threshmill.plans.text_sql import N_WORDS, normalized, rule_results

_ON_TIME_EVENTS = (
    f"(SELECT * FROM {DISTINCT_EVENTS} WHERE received_at <= ts + INTERVAL 1 HOUR)"
)

DEDUPLICATED_EVENTS = f"SELECT * FROM {DISTINCT_EVENTS}"

LANDED_TOTALS = f"""
    SELECT ts::DATE AS day,
           CASE WHEN ts IS NULL THEN 'no_time'
                WHEN event_type IN ('view', 'click', 'purchase', 'signup', 'error') THEN 'stored'
                ELSE 'bad_type' END AS status,
           {TOTALS_AGGREGATES}
    FROM {DISTINCT_EVENTS}
    GROUP BY ALL"""

ON_TIME_DAILY_TOTALS = f"""
    SELECT ts::DATE::TIMESTAMP AS window_start, event_type, {TOTALS_AGGREGATES} FROM {_ON_TIME_EVENTS} GROUP BY ALL"""

CORRECTED_SLIDING_TOTALS = sliding_totals(DISTINCT_EVENTS)

ON_TIME_SESSIONS = sessions(_ON_TIME_EVENTS)

PURCHASES_WITH_RECENT_VIEW = f"""
    SELECT * EXCLUDE (view_ts) FROM ({last_views(_ON_TIME_EVENTS, "v.ts >= p.ts - INTERVAL 1 HOUR")})
    WHERE user_id IS NOT NULL"""

CURRENT_SOURCE_TOTALS = f"""
    SELECT source, count(*) AS n_docs, sum({N_WORDS})::BIGINT AS n_words
    FROM ({MERGED_DOCUMENTS})
    GROUP BY source"""

FIRST_SEEN_DOCUMENTS = """
    SELECT doc_id, text, lang, source FROM corpus_docs
    WHERE text IS NOT NULL
    QUALIFY doc_id = min(doc_id) OVER (PARTITION BY text)"""

GATED_DOCUMENTS = f"""
    WITH upserts AS (
        SELECT DISTINCT change_id AS doc_id, doc_id AS target, text FROM doc_changes
        WHERE op = 'upsert' AND doc_changes.doc_id IS NOT NULL),
    cleaned AS MATERIALIZED ({normalized("upserts")})
    SELECT doc_id AS change_id, target AS doc_id, keep, failed_rules, if(keep, text, NULL) AS text
    FROM ({rule_results("cleaned")}) JOIN ({fully_masked("cleaned")}) USING (doc_id)"""
