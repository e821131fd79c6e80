"""Table operators: cleaning, indexing, time-series features and data-quality profiles."""
