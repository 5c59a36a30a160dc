"""Operators for preparing LLM training data. The rest of the library does not depend on them.

=====================  ==========================================================================
``decontamination``    detects benchmark contamination in documents
``secret_scan``        detects credentials and validates keys and tokens by parsing them
``url_filter``         filters URLs by host and path rules
``jaccard_join``       joins texts on exact n-gram Jaccard similarity
``grid_join``          joins embeddings on exact cosine similarity
``suffix_dedup``       finds and removes long duplicate byte substrings
``best_fit``           packs documents into sequences with few splits and little padding
``license_scan``       detects license notices
``co_training``        trains a quality model from a few labels and many unlabelled documents
``toxicity``           scores toxicity categories with a classifier chain
=====================  ==========================================================================

``queries`` applies each operator to a stored table. Documents are rows with an integer ``doc_id``
and a ``text`` column. Each text is processed as a whole and must fit in a task's memory.
"""
