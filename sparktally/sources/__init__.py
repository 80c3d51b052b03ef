"""Readers and writers: Parquet dumps, text files, SequenceFiles and keyed tables."""
