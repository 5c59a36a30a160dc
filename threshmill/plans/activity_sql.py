"""DuckDB equivalents of the `threshmill.plans.activity` jobs, plus shared SQL fragments."""

DISTINCT_EVENTS = "(SELECT DISTINCT * FROM reader_events)"
TOTALS_AGGREGATES = (
    "count(*) AS n_events, sum(value) FILTER (isfinite(value)) AS total_value"
)


def sliding_totals(events: str) -> str:
    """Return SQL for totals by event type over one-hour windows that slide every 15 minutes."""
    return f"""
        SELECT time_bucket(INTERVAL 15 MINUTE, ts) - to_minutes(back) AS window_start,
               window_start + INTERVAL 1 HOUR AS window_end, event_type, {TOTALS_AGGREGATES}
        FROM (SELECT *, unnest([0, 15, 30, 45]) AS back FROM {events} WHERE ts IS NOT NULL)
        GROUP BY window_start, event_type"""


def sessions(events: str) -> str:
    """Return SQL that sessionizes each user's events with a 30-minute inactivity gap."""
    return f"""
        SELECT user_id, min(ts) AS session_start, max(ts) AS session_end, count(*) AS n_events
        FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY user_id ORDER BY ts) AS session
              FROM (SELECT *, ts > lag(ts) OVER (PARTITION BY user_id ORDER BY ts)
                                   + INTERVAL 30 MINUTE AS opens
                    FROM {events} WHERE user_id IS NOT NULL AND ts IS NOT NULL))
        GROUP BY user_id, session"""


def last_views(events: str, condition: str = "true") -> str:
    """Return SQL that as-of joins each purchase ``p`` to the last view ``v`` meeting `condition`."""
    return f"""
        SELECT p.event_id, p.user_id, p.ts,
               v.event_id AS view_event_id, v.ts AS view_ts, v.doc_id AS view_doc_id
        FROM (SELECT * FROM {events} WHERE event_type = 'purchase') p
        LEFT JOIN (SELECT * FROM {events} WHERE event_type = 'view') v
            ON v.user_id = p.user_id AND v.ts <= p.ts AND {condition}
        QUALIFY row_number() OVER (PARTITION BY p.event_id ORDER BY v.ts DESC, v.event_id DESC) = 1
    """


SLIDING_TOTALS = sliding_totals("events")

SESSIONS = sessions(DISTINCT_EVENTS)

PURCHASES_WITH_LAST_VIEW = last_views(DISTINCT_EVENTS)

EXACT_ACTIVE_USERS = f"""
    WITH dated AS (SELECT ts::DATE AS day, user_id FROM {DISTINCT_EVENTS} WHERE ts IS NOT NULL)
    SELECT *, (SELECT count(DISTINCT user_id) FROM dated
               WHERE dated.day BETWEEN daily.day - 6 AND daily.day) AS users_7d
    FROM (SELECT day, count(*) AS n_events, count(DISTINCT user_id) AS users_1d
          FROM dated GROUP BY day) daily"""

REVENUE_BY_VIEWED_SOURCE = f"""
    SELECT source, count(*) AS n_purchases, count(DISTINCT user_id) AS n_buyers,
           sum(value) FILTER (isfinite(value)) AS revenue
    FROM (
        SELECT event_id,
               CASE c.op WHEN 'upsert' THEN c.source WHEN 'delete' THEN NULL ELSE d.source END
                   AS source
        FROM ({PURCHASES_WITH_LAST_VIEW})
        LEFT JOIN doc_changes c
            ON c.doc_id = view_doc_id AND c.changed_at <= view_ts AND c.op IN ('upsert', 'delete')
        LEFT JOIN corpus_docs d ON d.doc_id = view_doc_id
        QUALIFY row_number() OVER (
            PARTITION BY event_id ORDER BY c.changed_at DESC, c.change_id DESC) = 1)
    JOIN {DISTINCT_EVENTS} USING (event_id)
    GROUP BY source"""

LATE_EVENTS_BY_DELAY = f"""
    WITH lags AS (
        SELECT epoch_us(max(ts) OVER (
                   ORDER BY received_at
                   RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING))
               - epoch_us(ts) AS lag
        FROM {DISTINCT_EVENTS} WHERE ts IS NOT NULL)
    SELECT *, n_late / nullif(n_events, 0) AS late_share
    FROM (SELECT delay_seconds, (SELECT count(*) FROM lags) AS n_events,
                 (SELECT count(*) FROM lags WHERE lag > delay_seconds::BIGINT * 1000000) AS n_late
          FROM (SELECT unnest([60, 600, 3600, 21600, 86400]) AS delay_seconds))"""
