"""Jobs: operators composed into the word-count, keyed-table and domain-ranking jobs.

Each job is a function over DataFrames, plus a `run_*` function taking a session and the
folder holding the input tables, which reads them and returns the job's result lazily.
"""
