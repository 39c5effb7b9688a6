"""Table operators: cleaning, statistics, sampling, models and metrics."""
