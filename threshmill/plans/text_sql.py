"""DuckDB equivalents of the jobs in `threshmill.plans.text`, plus shared SQL fragments."""

WORD_PATTERN = r"'[^\t-\r ]+'"
WORDS = f"regexp_extract_all(lower(coalesce(text, '')), {WORD_PATTERN})"
N_WORDS = f"len({WORDS})"


def numbered_lines(docs: str) -> str:
    """Build a query that explodes each document into numbered lines."""
    return f"""
        SELECT *, regexp_matches(line, {WORD_PATTERN}) AS filled
        FROM (SELECT doc_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS i
              FROM (SELECT doc_id, string_split(text, chr(10)) AS lines FROM {docs}))"""


def ngrams(table: str, key_col: str, n: int) -> str:
    """Build a query that returns each word n-gram with its zero-based position."""
    return f"""
        SELECT {key_col}, i - 1 AS position, string_agg(word, ' ') OVER run AS gram
        FROM (SELECT {key_col}, unnest(words) AS word, generate_subscripts(words, 1) AS i
              FROM (SELECT {key_col}, {WORDS} AS words FROM {table}))
        WINDOW run AS (PARTITION BY {key_col} ORDER BY i ROWS BETWEEN CURRENT ROW AND {n - 1} FOLLOWING)
        QUALIFY count(*) OVER run = {n}"""


def normalized(docs: str) -> str:
    """Build a query that normalizes whitespace and removes control characters."""
    text_expr = "text"
    for pattern, replacement in (
        (r"\r\n?", "chr(10)"),
        (r"[\t\v\f\p{Zs}]", "' '"),
        (r"[\x00-\x09\x0B-\x1F\x7F-\x{9F}]", "''"),
        (" +", "' '"),
        ("(?m)^ | $", "''"),
    ):
        text_expr = f"regexp_replace({text_expr}, '{pattern}', {replacement}, 'g')"
    return f"SELECT * REPLACE ({text_expr} AS text) FROM {docs}"


def without_lines(docs: str, drop_condition: str) -> str:
    """Build a query that removes the non-blank lines matching `drop_condition`."""
    return f"""
        SELECT doc_id,
               CASE WHEN any_value(text) IS NOT NULL THEN coalesce(
                   string_agg(line, chr(10) ORDER BY i) FILTER (NOT doomed), '') END AS text,
               count(*) FILTER (doomed) AS n_removed
        FROM {docs}
        LEFT JOIN (SELECT *, filled AND {drop_condition} AS doomed FROM ({numbered_lines(docs)}))
            USING (doc_id)
        GROUP BY doc_id"""


def without_repeated_lines(docs: str) -> str:
    """Build a query that deduplicates lines within each document, keeping the first occurrence."""
    return without_lines(docs, "i > min(i) OVER (PARTITION BY doc_id, line)")


def text_stats(docs: str) -> str:
    """Build a query for each document's word and line counts and character ratios."""
    return rf"""
        SELECT doc_id, n_words, n_lines,
               length(chars) / nullif(n_words, 0) AS mean_word_length,
               length(regexp_replace(chars, '\PL', '', 'g')) / nullif(length(chars), 0)
                   AS letter_ratio,
               length(regexp_replace(chars, '[\pL\pM\pN]', '', 'g')) / nullif(length(chars), 0)
                   AS symbol_ratio
        FROM (SELECT doc_id, {N_WORDS} AS n_words,
                     len([line FOR line IN string_split(coalesce(text, ''), chr(10))
                          IF regexp_matches(line, {WORD_PATTERN})]) AS n_lines,
                     regexp_replace(text, '[\t-\r ]', '', 'g') AS chars
              FROM {docs})"""


def repetition_stats(docs: str) -> str:
    """Build a query for each document's repeated-line ratio and top-bigram ratio."""
    return f"""
        SELECT doc_id, repeated_line_ratio, top_bigram, top_bigram_ratio
        FROM {docs}
        LEFT JOIN (
            SELECT doc_id, (count(*) - count(DISTINCT line)) / count(*) AS repeated_line_ratio
            FROM ({numbered_lines(docs)}) WHERE filled GROUP BY doc_id) USING (doc_id)
        LEFT JOIN (
            SELECT doc_id, first(gram ORDER BY n DESC, gram) AS top_bigram,
                   max(n) / sum(n) AS top_bigram_ratio
            FROM (SELECT doc_id, gram, count(*) AS n
                  FROM ({ngrams(docs, "doc_id", 2)}) GROUP BY ALL)
            GROUP BY doc_id) USING (doc_id)"""


def rule_results(docs: str) -> str:
    """Build a query that lists the quality rules each document fails."""
    return f"""
        SELECT doc_id, len(failed_rules) = 0 AS keep, failed_rules
        FROM (
            SELECT doc_id, [rule FOR rule IN [
                if(letter_ratio >= 0.7, NULL, 'letters'),
                if(repeated_line_ratio <= 0.3, NULL, 'repeated_lines'),
                if(symbol_ratio <= 0.1, NULL, 'symbols'),
                if(top_bigram_ratio <= 0.2, NULL, 'top_bigram'),
                if(n_words BETWEEN 50 AND 100000, NULL, 'word_count'),
                if(mean_word_length BETWEEN 3 AND 10, NULL, 'word_length')
            ] IF rule IS NOT NULL] AS failed_rules
            FROM ({text_stats(docs)}) JOIN ({repetition_stats(docs)}) USING (doc_id))"""


NORMALIZED_TEXTS = f"""
    SELECT doc_id, text, text IS DISTINCT FROM original AS changed
    FROM ({normalized("(SELECT *, text AS original FROM corpus_docs)")})"""

TEXT_STATS = text_stats("corpus_docs")

REPETITION_STATS = repetition_stats("corpus_docs")

RULE_RESULTS = rule_results("corpus_docs")

RULE_IMPACT = f"""
    SELECT source, rule, count(*) AS n_docs,
           count(*) FILTER (list_contains(failed_rules, rule)) AS n_failed,
           count(*) FILTER (failed_rules = [rule]) AS n_only,
           sum(if(failed_rules = [rule], n_words, 0))::BIGINT AS words_only
    FROM (SELECT source, failed_rules, {N_WORDS} AS n_words,
                 unnest(['letters', 'repeated_lines', 'symbols', 'top_bigram', 'word_count',
                         'word_length']) AS rule
          FROM corpus_docs JOIN ({RULE_RESULTS}) USING (doc_id))
    GROUP BY source, rule"""

WITHOUT_REPEATED_LINES = without_repeated_lines("corpus_docs")

WITHOUT_COMMON_LINES = without_lines(
    "corpus_docs", "count(DISTINCT doc_id) OVER (PARTITION BY line) > 5"
)

EXACT_LINE_COUNTS = f"""
    SELECT line, count(DISTINCT doc_id) AS n_docs
    FROM ({numbered_lines("corpus_docs")}) WHERE filled GROUP BY line"""
