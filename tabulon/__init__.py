"""tabulon: analytics jobs for wealth lists, outbreak counts, a lending library and
rating-based recommenders, written as Spark DataFrame plans.

Every job is a pure function from DataFrames to a DataFrame, so Catalyst sees the
whole plan; jobs that persist results write new folders under the session's shared
checkpoint directory and never overwrite a path that is being read.
"""

__all__ = ["session"]
