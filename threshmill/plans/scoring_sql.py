"""DuckDB equivalents of the language and perplexity jobs in `threshmill.plans.scoring`."""

from threshmill.plans.text_sql import WORDS, ngrams

_TRIGRAMS = r"""
    SELECT doc_id, lang, unnest([substr('_' || run || '_', i + 1, 3) FOR i IN range(length(run))])
        AS trigram
    FROM (SELECT doc_id, lang, unnest(regexp_extract_all(lower(text), '\pL+')) AS run
          FROM corpus_docs)"""

LANGUAGE_PROFILES = f"""
    SELECT lang, trigram, count(*) AS n_occurrences,
           (row_number() OVER (PARTITION BY lang ORDER BY count(*) DESC, trigram))::INT AS position
    FROM ({_TRIGRAMS})
    WHERE lang IN ('de', 'en', 'es', 'fr')
    GROUP BY lang, trigram
    QUALIFY position <= 300"""

IDENTIFIED_LANGUAGES = f"""
    WITH trigrams AS ({_TRIGRAMS}),
    best AS (
        SELECT doc_id, profile.lang AS predicted_lang, count(*) AS score
        FROM trigrams JOIN ({LANGUAGE_PROFILES}) profile USING (trigram)
        GROUP BY doc_id, profile.lang
        QUALIFY row_number() OVER (PARTITION BY doc_id ORDER BY score DESC, predicted_lang) = 1)
    SELECT doc_id, predicted_lang, score / n AS coverage,
           coalesce(predicted_lang = lang, false) AS agrees
    FROM corpus_docs
    LEFT JOIN best USING (doc_id)
    LEFT JOIN (SELECT doc_id, count(*) AS n FROM trigrams GROUP BY doc_id) USING (doc_id)"""

PERPLEXITIES = f"""
    WITH training AS (
        SELECT * FROM corpus_docs
        WHERE doc_id IN (SELECT doc_id FROM doc_ratings WHERE quality = 1
                         EXCEPT SELECT doc_id FROM doc_ratings WHERE quality = 0)),
    bigrams AS (
        SELECT doc_id, lang, gram, split_part(gram, ' ', 1) AS head
        FROM ({ngrams("corpus_docs", "doc_id", 2)}) JOIN corpus_docs USING (doc_id)),
    seen AS (SELECT * FROM bigrams SEMI JOIN training USING (doc_id)),
    scores AS (
        SELECT doc_id, count(*) AS n_bigrams,
               exp(avg(-ln((coalesce(n_pair, 0) + 1) / (coalesce(n_head, 0) + v)))) AS perplexity
        FROM bigrams
        LEFT JOIN (SELECT lang, gram, count(*) AS n_pair FROM seen GROUP BY ALL) USING (lang, gram)
        LEFT JOIN (SELECT lang, head, count(*) AS n_head FROM seen GROUP BY ALL) USING (lang, head)
        LEFT JOIN (SELECT lang, count(DISTINCT word) + 1 AS v
                   FROM (SELECT lang, unnest({WORDS}) AS word FROM training)
                   GROUP BY lang) USING (lang)
        GROUP BY doc_id)
    SELECT doc_id, lang, coalesce(n_bigrams, 0) AS n_bigrams, perplexity
    FROM corpus_docs LEFT JOIN scores USING (doc_id)"""

PERPLEXITY_FILTER_RESULTS = f"""
    WITH scores AS MATERIALIZED ({PERPLEXITIES})
    SELECT doc_id, lang, perplexity, cutoff,
           coalesce(perplexity <= cutoff * 1.000000001, false) AS keep
    FROM scores
    LEFT JOIN (SELECT lang, list_sort(list(perplexity))[(9 * count(*) + 9) // 10] AS cutoff
               FROM scores WHERE perplexity IS NOT NULL GROUP BY lang) USING (lang)"""
