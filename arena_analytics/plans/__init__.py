"""The jobs, each a function of (spark, source_dir, ...) returning a DataFrame."""
