"""DuckDB equivalents of the jobs in `threshmill.plans.sensitive`.

DuckDB regexes do not support lookaround. To mark the boundaries of a digit sequence, the queries
wrap it in the sentinel brackets ⟦ and ⟧, so the input text must not contain them.
"""

from threshmill.plans.text_sql import ngrams

_EMAIL_PATTERN = r"'[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}'"
_PHONE_PATTERN = r"'(\+⟦1⟧ )?(\(⟦\d{3}⟧\) |⟦\d{3}⟧-)⟦\d{3}⟧-⟦\d{4}⟧'"
_CARD_PATTERN = r"'⟦\d{4}(?:(?:⟧[ -]⟦)?\d{4}){3}⟧'"
_DOTTED_NUMBER_PATTERN = r"'\d+(?:\.\d+)*'"
_SECRET_PATTERN = (
    """'(?i)((?:token|secret|password|api_key)["'']? *[=:] *["'']?)[a-z0-9_+/-]{16,}'"""
)
_IS_CARD = r"""
    list_sum([if(i % 2 = 0, d::INT, d::INT * 2 % 10 + d::INT // 5)
              FOR d, i IN regexp_extract_all(found, '\d')]) % 10 = 0"""
_IS_IP = r"""
    regexp_full_match(found, '\d{1,3}(\.\d{1,3}){3}')
    AND list_max(try_cast(string_split(found, '.') AS INT[])) <= 255"""


def _mask_matches(docs: str, pattern: str, mask: str, count_col: str) -> str:
    return f"""
        SELECT * REPLACE (regexp_replace(text, {pattern}, '{mask}', 'g') AS text),
               coalesce(len(regexp_extract_all(text, {pattern})), 0) AS {count_col}
        FROM {docs}"""


def _mask_matches_if(
    docs: str, pattern: str, condition: str, mask: str, count_col: str
) -> str:
    return f"""
        SELECT * EXCLUDE (pieces) REPLACE (array_to_string(
                   [concat(gap, pieces[k]) FOR gap, k IN regexp_split_to_array(text, {pattern})],
                   '') AS text),
               coalesce(len([piece FOR piece IN pieces IF piece = '{mask}']), 0) AS {count_col}
        FROM (SELECT *, [if({condition}, '{mask}', found)
                         FOR found IN regexp_extract_all(text, {pattern})] AS pieces
              FROM {docs})"""


def _replace_matches(docs: str, pattern: str, replacement: str) -> str:
    return f"""(SELECT * REPLACE (regexp_replace(text, '{pattern}', '{replacement}', 'g') AS text)
                FROM {docs})"""


def without_secrets(docs: str) -> str:
    """Build a query that masks and counts secrets in each document."""
    return _mask_matches(docs, _SECRET_PATTERN, r"\1[SECRET]", "n_secrets")


def without_personal_data(docs: str) -> str:
    """Build a query that masks and counts PII in each document."""
    docs = _replace_matches(
        f"({_mask_matches(docs, _EMAIL_PATTERN, '[EMAIL]', 'n_emails')})",
        r"\d+",
        r"⟦\0⟧",
    )
    # Insert an extra sentinel so a phone match cannot start at a ( or + directly after a digit.
    docs = f"({_mask_matches(_replace_matches(docs, '⟧[(+]', r'\0⟧'), _PHONE_PATTERN, '[PHONE]', 'n_phones')})"
    docs = _replace_matches(
        f"({_mask_matches_if(docs, _CARD_PATTERN, _IS_CARD, '[CARD]', 'n_cards')})",
        "[⟦⟧]",
        "",
    )
    return _mask_matches_if(docs, _DOTTED_NUMBER_PATTERN, _IS_IP, "[IP]", "n_ips")


def fully_masked(docs: str) -> str:
    """Build a query that masks secrets first and then PII."""
    return without_personal_data(f"({without_secrets(docs)})")


def license_tags(docs: str) -> str:
    """Build a query that lists the licenses each document mentions."""
    return rf"""
        SELECT doc_id, [license[1] FOR license IN [
                   ['apache', 'apache license'], ['cc-by-nc', 'cc by-nc'],
                   ['gpl', 'general public license'], ['mit', 'mit license'],
                   ['reserved', 'all rights reserved']
               ] IF regexp_matches(spaced, '(?i)(^|[^a-z])' || license[2])] AS licenses
        FROM (SELECT doc_id, regexp_replace(text, '[\t-\r ]+', ' ', 'g') AS spaced FROM {docs})"""


WITHOUT_PERSONAL_DATA = without_personal_data("(SELECT doc_id, text FROM corpus_docs)")

WITHOUT_SECRETS = without_secrets("(SELECT doc_id, text FROM corpus_docs)")

LICENSE_TAGS = license_tags("corpus_docs")

FINDINGS_BY_SOURCE = f"""
    SELECT source, finding, count(*) AS n_docs, count(*) / any_value(n_all) AS share,
           min(doc_id) AS first_doc_id
    FROM (
        SELECT source, doc_id, n_all, unnest(
            [if(n_emails > 0, 'email', NULL), if(n_phones > 0, 'phone', NULL),
             if(n_cards > 0, 'card', NULL), if(n_ips > 0, 'ip', NULL),
             if(n_secrets > 0, 'secret', NULL)] || ['license:' || tag FOR tag IN licenses]
        ) AS finding
        FROM (SELECT doc_id, source, count(*) OVER (PARTITION BY source) AS n_all FROM corpus_docs)
        JOIN ({WITHOUT_PERSONAL_DATA}) USING (doc_id)
        JOIN ({WITHOUT_SECRETS}) USING (doc_id)
        JOIN ({LICENSE_TAGS}) USING (doc_id))
    WHERE finding IS NOT NULL
    GROUP BY source, finding"""

SHARED_EVALUATION_NGRAMS = f"""
    WITH doc_grams AS (SELECT DISTINCT doc_id, gram FROM ({ngrams("corpus_docs", "doc_id", 13)})),
    item_grams AS (SELECT DISTINCT item_id, gram FROM ({ngrams("eval_passages", "item_id", 13)}))
    SELECT doc_id, item_id, count(*) AS n_shared, count(*) / any_value(n_grams) AS item_coverage
    FROM doc_grams
    JOIN (SELECT *, count(*) OVER (PARTITION BY item_id) AS n_grams FROM item_grams) USING (gram)
    GROUP BY doc_id, item_id"""

BENCHMARK_EXPOSURE = f"""
    SELECT item_id, count(DISTINCT item.gram) AS n_grams, count(DISTINCT doc.gram) AS n_exposed,
           count(DISTINCT doc_id) AS n_docs, count(DISTINCT source) AS n_sources,
           min(doc_id) AS first_doc_id
    FROM benchmark
    LEFT JOIN ({ngrams("benchmark", "item_id", 13)}) item USING (item_id)
    LEFT JOIN ({ngrams("documents", "doc_id", 13)}) doc ON doc.gram = item.gram
    LEFT JOIN documents USING (doc_id)
    GROUP BY item_id"""
