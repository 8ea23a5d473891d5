"""Reading and writing topics, archives, tables and line corpora."""
