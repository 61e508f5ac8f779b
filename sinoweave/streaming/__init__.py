"""Structured Streaming forms of the corpus, lookup and request-count jobs.

Every stream reads Parquet files as they land in a folder, processes each
micro-batch with the same DataFrame operators as the batch jobs, and writes
the batch's rows to a folder named by its batch id. Spark replays a batch
after a failure with the same id and the same input, and the write replaces
that folder, so a stop at any point followed by a restart from the checkpoint
neither loses nor duplicates rows. The current table is the union of the
batch folders with repeated keys resolved on read (the newest batch wins).
"""
