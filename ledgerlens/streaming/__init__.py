"""Structured Streaming jobs over folders where sale, change and text files arrive.

Every job keeps its progress in a checkpoint folder and writes in a way that a
replayed micro-batch overwrites rather than duplicates, so a job can be stopped
and restarted at any point without losing or double counting rows. Running
aggregates keep their state in Spark's state store and emit only the groups a
batch changed.
"""
