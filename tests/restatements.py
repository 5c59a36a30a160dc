"""Mapping from each job with an exact expected result to its DuckDB reference query."""

from threshmill.plans import (
    activity,
    activity_sql,
    backfills,
    backfills_sql,
    chat,
    chat_sql,
    datasets,
    datasets_sql,
    duplicates,
    duplicates_sql,
    intake,
    intake_sql,
    releases,
    releases_sql,
    reports,
    reports_sql,
    scoring,
    scoring_sql,
    sensitive,
    sensitive_sql,
    text,
    text_sql,
    vectors,
    vectors_sql,
    web,
    web_sql,
)

REFERENCE_QUERIES = {
    intake.ingest_parquet_documents: intake_sql.DELIVERY_TOTALS,
    intake.merge_doc_changes: intake_sql.MERGED_DOCUMENTS,
    intake.merge_recrawled_pages: intake_sql.LATEST_PAGES,
    web.normalize_urls: web_sql.CANONICAL_URLS,
    web.filter_domains: web_sql.UNBLOCKED_PAGES,
    web.host_crawl_report: web_sql.HOST_TOTALS,
    text.normalize_text: text_sql.NORMALIZED_TEXTS,
    text.text_stats: text_sql.TEXT_STATS,
    text.repetition_stats: text_sql.REPETITION_STATS,
    text.apply_quality_rules: text_sql.RULE_RESULTS,
    text.quality_rule_impact: text_sql.RULE_IMPACT,
    text.dedup_lines_within: text_sql.WITHOUT_REPEATED_LINES,
    text.remove_common_lines: text_sql.WITHOUT_COMMON_LINES,
    scoring.build_language_profiles: scoring_sql.LANGUAGE_PROFILES,
    scoring.identify_language: scoring_sql.IDENTIFIED_LANGUAGES,
    scoring.score_perplexity: scoring_sql.PERPLEXITIES,
    scoring.filter_by_perplexity: scoring_sql.PERPLEXITY_FILTER_RESULTS,
    duplicates.dedup_exact: duplicates_sql.EXACT_DEDUPLICATED_DOCUMENTS,
    duplicates.source_overlap: duplicates_sql.SOURCE_OVERLAP,
    duplicates.repeated_spans: duplicates_sql.REPEATED_SPANS,
    duplicates.cluster_duplicates: duplicates_sql.DUPLICATE_CLUSTERS,
    duplicates.duplicate_threshold_report: duplicates_sql.KEPT_BY_THRESHOLD,
    duplicates.update_duplicate_clusters: duplicates_sql.UPDATED_CLUSTERS,
    sensitive.redact_pii: sensitive_sql.WITHOUT_PERSONAL_DATA,
    sensitive.redact_secrets: sensitive_sql.WITHOUT_SECRETS,
    sensitive.detect_licenses: sensitive_sql.LICENSE_TAGS,
    sensitive.sensitive_content_report: sensitive_sql.FINDINGS_BY_SOURCE,
    sensitive.flag_contamination: sensitive_sql.SHARED_EVALUATION_NGRAMS,
    sensitive.benchmark_exposure: sensitive_sql.BENCHMARK_EXPOSURE,
    datasets.curate_corpus: datasets_sql.CURATED_CORPUS,
    releases.publish_corpus_release: releases_sql.RELEASE_CHANGES,
    chat.validate_conversations: chat_sql.CONVERSATION_FLAGS,
    chat.render_conversations: chat_sql.RENDERED_CONVERSATIONS,
    vectors.nearest_neighbors: vectors_sql.NEAREST_DOCUMENTS,
    reports.corpus_language_summary: reports_sql.LANGUAGE_TOTALS,
    reports.corpus_report: reports_sql.LENGTH_QUANTILES,
    reports.revenue_report: reports_sql.REVENUE_BY_GEOGRAPHY,
    activity.window_events: activity_sql.SLIDING_TOTALS,
    activity.sessionize: activity_sql.SESSIONS,
    activity.asof_join: activity_sql.PURCHASES_WITH_LAST_VIEW,
    activity.purchase_attribution: activity_sql.REVENUE_BY_VIEWED_SOURCE,
    activity.watermark_loss_report: activity_sql.LATE_EVENTS_BY_DELAY,
    backfills.dedup_stream: backfills_sql.DEDUPLICATED_EVENTS,
    backfills.stream_events_to_table: backfills_sql.LANDED_TOTALS,
    backfills.stream_tumbling_windows: backfills_sql.ON_TIME_DAILY_TOTALS,
    backfills.stream_sliding_windows: backfills_sql.CORRECTED_SLIDING_TOTALS,
    backfills.stream_sessions: backfills_sql.ON_TIME_SESSIONS,
    backfills.stream_asof_join: backfills_sql.PURCHASES_WITH_RECENT_VIEW,
    backfills.stream_doc_changes: backfills_sql.CURRENT_SOURCE_TOTALS,
    backfills.stream_dedup_documents: backfills_sql.FIRST_SEEN_DOCUMENTS,
    backfills.stream_quality_gate: backfills_sql.GATED_DOCUMENTS,
}
