"""DataFrame operators: each takes DataFrames and returns a DataFrame.

They chain with ``DataFrame.transform`` and never touch storage; readers,
sinks and jobs do that.
"""
