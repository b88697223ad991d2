"""Continuous variants of the marts, the file load and the history, on Structured Streaming.

Each job reads a stream, keeps its progress in a checkpoint folder and
publishes its table from ``foreachBatch``, so a restart replays at most the
unfinished micro-batch and every publishing step is safe to repeat.
"""
