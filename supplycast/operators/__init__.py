"""General DataFrame operators: point-in-time aggregation, ranking, quantiles, labels and splits."""
