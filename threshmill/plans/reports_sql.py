"""DuckDB equivalents of the jobs in `threshmill.plans.reports`."""

from threshmill.plans.text_sql import N_WORDS, numbered_lines

LANGUAGE_TOTALS = f"""
    SELECT lang, count(*) AS n_docs, sum(n_words)::BIGINT AS n_words
    FROM (SELECT lang, {N_WORDS} AS n_words FROM documents
          QUALIFY doc_id = min(doc_id) OVER (PARTITION BY text))
    WHERE n_words >= 50
    GROUP BY lang"""

LENGTH_QUANTILES = f"""
    SELECT CASE grouping(lang, source) WHEN 0 THEN 'source' WHEN 1 THEN 'lang' ELSE 'total' END
               AS level,
           lang, source, count(*) AS n_docs, coalesce(sum(n), 0)::BIGINT AS n_words,
           quantile_cont(n, 0.5) AS p50, quantile_cont(n, 0.9) AS p90, quantile_cont(n, 0.99) AS p99
    FROM (SELECT lang, source, {N_WORDS} AS n FROM corpus_docs)
    GROUP BY ROLLUP (lang, source)"""

EXACT_DISTINCT_CONTENT = f"""
    SELECT if(grouping(source) = 0, 'source', 'total') AS level, source,
           count(DISTINCT doc_id) AS n_docs, count(line) AS n_lines,
           count(DISTINCT text) AS distinct_texts, count(DISTINCT line) AS distinct_lines
    FROM corpus_docs
    LEFT JOIN (SELECT * FROM ({numbered_lines("corpus_docs")}) WHERE filled) USING (doc_id)
    WHERE text IS NOT NULL
    GROUP BY ROLLUP (source)"""

REVENUE_BY_GEOGRAPHY = """
    SELECT CASE grouping(r_name, n_name, order_year)
               WHEN 0 THEN 'year' WHEN 1 THEN 'nation' WHEN 3 THEN 'region' ELSE 'total'
           END AS level,
           r_name AS region_name, n_name AS nation_name, order_year, count(*) AS n_lines,
           sum(l_extendedprice * (1 - l_discount)) AS revenue
    FROM lineitem
    JOIN (SELECT *, year(o_orderdate)::INT AS order_year FROM orders) ON l_orderkey = o_orderkey
    JOIN customer ON o_custkey = c_custkey
    JOIN nation ON c_nationkey = n_nationkey
    JOIN region ON n_regionkey = r_regionkey
    WHERE isfinite(l_extendedprice) AND isfinite(l_discount)
    GROUP BY ROLLUP (r_name, n_name, order_year)"""
