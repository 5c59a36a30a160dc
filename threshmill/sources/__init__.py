"""Input schemas, source file readers, and tables with atomic commits."""
