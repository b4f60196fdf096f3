"""Jobs of (spark, data_dir) that read the raw exports and return a model or report."""
