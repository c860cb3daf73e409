"""The models and their jobs: the music star variants, the listening lookup
tables, the travel warehouse, incremental loads and reports."""
