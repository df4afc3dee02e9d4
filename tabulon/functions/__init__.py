"""Column-expression helpers shared by the jobs; all built-in Spark functions."""
