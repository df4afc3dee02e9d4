"""General DataFrame operators: cleaning, profiling, data quality and change batches."""
