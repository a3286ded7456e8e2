"""DataFrame-to-DataFrame operators: deduplication, batching, aggregation, ranking, folds."""
