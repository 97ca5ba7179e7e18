"""Structured Streaming forms of the jobs.

Streams read landing folders (or a message-log topic) and write through checkpointed sinks, so
a stopped query resumes where it stopped: no input row is lost or emitted twice. What a job
keeps between batches is a table that can be read (`carried`) or Spark's own stream state.
"""
