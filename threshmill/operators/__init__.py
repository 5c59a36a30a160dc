"""DataFrame transformations. Documents have a unique ``doc_id`` and a nullable ``text``."""
