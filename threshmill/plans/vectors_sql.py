"""Brute-force DuckDB equivalent of the exact search in `threshmill.plans.vectors`."""

_IS_VALID_VECTOR = """
    len(embedding) = 64 AND len([x FOR x IN embedding IF isfinite(x)]) = 64
    AND len([x FOR x IN embedding IF x <> 0]) > 0"""

NEAREST_DOCUMENTS = f"""
    WITH probes AS MATERIALIZED (
        SELECT probe_id, embedding::DOUBLE[] AS probe FROM probe_vectors WHERE {_IS_VALID_VECTOR}),
    docs AS MATERIALIZED (
        SELECT doc_id, embedding::DOUBLE[] AS doc FROM doc_vectors WHERE {_IS_VALID_VECTOR})
    SELECT probe_id,
           (row_number() OVER (PARTITION BY probe_id ORDER BY cosine DESC, doc_id))::INT
               AS position,
           doc_id, cosine
    FROM (SELECT probe_id, doc_id, list_cosine_similarity(probe, doc) AS cosine FROM probes, docs)
    QUALIFY position <= 10"""
