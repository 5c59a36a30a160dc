"""Brute-force DuckDB equivalents of the `threshmill.plans.duplicates` jobs."""

from threshmill.plans.intake_sql import MERGED_DOCUMENTS
from threshmill.plans.text_sql import ngrams


def _shingles(docs: str, id_column: str) -> str:
    return f"""
        SELECT *, count(*) OVER (PARTITION BY id) AS size
        FROM (SELECT DISTINCT {id_column} AS id, gram FROM ({ngrams(docs, id_column, 5)}))"""


def _similar(left: str, right: str, threshold: float = 0.7) -> str:
    return f"""
        SELECT a.id AS doc_a, b.id AS doc_b, count(*) / (a.size + b.size - count(*)) AS jaccard
        FROM ({left}) a JOIN ({right}) b USING (gram)
        GROUP BY a.id, b.id, a.size, b.size
        HAVING jaccard >= {threshold}"""


def _similar_pairs(docs: str, threshold: float = 0.7) -> str:
    distinct_texts = f"(SELECT min(doc_id) AS doc_id, text FROM {docs} GROUP BY text)"
    shingles = _shingles(distinct_texts, "doc_id")
    return (
        f"SELECT * FROM ({_similar(shingles, shingles, threshold)}) WHERE doc_a < doc_b"
    )


def _clusters(docs: str, threshold: float = 0.7) -> str:
    return f"""
        WITH RECURSIVE pairs AS MATERIALIZED ({_similar_pairs(docs, threshold)}),
        links AS (SELECT doc_a, doc_b FROM pairs UNION SELECT doc_b, doc_a FROM pairs),
        reach AS (
            SELECT doc_a AS first_copy, doc_a AS other FROM links
            UNION SELECT first_copy, doc_b FROM reach JOIN links ON other = doc_a)
        SELECT doc_id, coalesce(lowest, first_copy) AS cluster_id,
               count(*) OVER (PARTITION BY coalesce(lowest, first_copy)) AS cluster_size
        FROM (SELECT doc_id,
                     if(text IS NULL, doc_id, min(doc_id) OVER (PARTITION BY text)) AS first_copy
              FROM {docs})
        LEFT JOIN (SELECT first_copy, min(other) AS lowest FROM reach GROUP BY ALL)
            USING (first_copy)"""


_UPSERTS = (
    "(SELECT DISTINCT * FROM doc_changes WHERE op = 'upsert' AND doc_id IS NOT NULL)"
)

EXACT_DEDUPLICATED_DOCUMENTS = """
    SELECT doc_id, lang, source, count(*) OVER (PARTITION BY text) AS n_copies
    FROM corpus_docs
    WHERE text IS NOT NULL
    QUALIFY doc_id = min(doc_id) OVER (PARTITION BY text)"""

SOURCE_OVERLAP = """
    WITH delivered AS (
        SELECT *, count(*) OVER (PARTITION BY source) AS n_texts
        FROM (SELECT DISTINCT source, text FROM corpus_docs WHERE text <> ''))
    SELECT a.source AS source_a, b.source AS source_b, count(*) AS n_shared,
           count(*) / any_value(a.n_texts) AS share_of_a
    FROM delivered a JOIN delivered b ON a.text = b.text AND a.source <> b.source
    GROUP BY a.source, b.source"""

REPEATED_SPANS = f"""
    WITH repeated AS (
        SELECT * FROM ({ngrams("corpus_docs", "doc_id", 50)})
        QUALIFY doc_id > min(doc_id) OVER (PARTITION BY gram)),
    covered AS (
        SELECT DISTINCT doc_id, unnest(range(position, position + 50)) AS word FROM repeated)
    SELECT doc_id, min(word) AS start_word, count(*) AS n_words
    FROM (SELECT *, word - row_number() OVER (PARTITION BY doc_id ORDER BY word) AS run
          FROM covered)
    GROUP BY doc_id, run"""

ALL_SIMILAR_PAIRS = _similar_pairs("corpus_docs")

DUPLICATE_CLUSTERS = _clusters("corpus_docs")

KEPT_BY_THRESHOLD = " UNION ALL ".join(rf"""
    SELECT {threshold_pct} AS threshold_pct, count(*) AS n_docs, count(DISTINCT cluster_id) AS n_kept,
           coalesce(sum(len(regexp_extract_all(text, '[^\t-\r ]+'))) FILTER (doc_id = cluster_id),
                    0)::BIGINT AS words_kept,
           coalesce(max(cluster_size), 0) AS largest_cluster
    FROM corpus_docs JOIN ({_clusters("corpus_docs", threshold_pct / 100)}) USING (doc_id)
    WHERE text IS NOT NULL""" for threshold_pct in (50, 60, 70, 80, 90))

EXACT_SURVIVORS = f"""
    SELECT doc_id, cluster_id AS kept_id, cluster_size AS n_members,
           CASE WHEN doc_id > min(doc_id) OVER (PARTITION BY text) THEN 'exact_copy'
                WHEN doc_id > cluster_id THEN 'near_copy' ELSE 'kept' END AS outcome
    FROM corpus_docs JOIN ({DUPLICATE_CLUSTERS}) USING (doc_id)
    WHERE text IS NOT NULL"""

EXACT_BEST_MATCHES = f"""
    SELECT change_id, doc_b AS match_doc_id, jaccard
    FROM ({_similar(_shingles(_UPSERTS, "change_id"), _shingles("corpus_docs", "doc_id"))})
    JOIN {_UPSERTS} ON change_id = doc_a AND doc_id <> doc_b
    QUALIFY row_number() OVER (PARTITION BY change_id ORDER BY jaccard DESC, doc_b) = 1"""

UPDATED_CLUSTERS = f"""
    SELECT doc_id, earlier.cluster_id AS old_cluster_id, later.cluster_id, later.cluster_size
    FROM ({_clusters(f"({MERGED_DOCUMENTS})")}) later
    LEFT JOIN ({DUPLICATE_CLUSTERS}) earlier USING (doc_id)"""
