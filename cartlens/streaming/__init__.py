"""Structured Streaming jobs that update tables incrementally as files arrive.

Each `start_*` function takes its input streams and a target location, and returns the running
queries. Checkpoints are stored in the target, so a restarted job resumes where it stopped, and a
replayed micro-batch neither loses nor duplicates rows.

These jobs never drop late data, and they remove duplicates however late they arrive. They therefore
set no watermark, and state grows with the number of distinct rows. It is kept on disk in RocksDB.
"""
