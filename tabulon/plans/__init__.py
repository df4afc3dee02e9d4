"""The four workloads (wealth, outbreak, lending, ratings) and the recommenders."""
