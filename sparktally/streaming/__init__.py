"""Structured Streaming jobs: running word counts, put-log application and domain counts.

Every job keeps its progress and state in a checkpoint folder and resumes from it after a
stop. Outputs written per micro-batch are keyed by the batch id and overwritten on a retry, so
a batch that runs twice after a failure leaves the same result as one that ran once.
"""
