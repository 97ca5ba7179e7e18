"""tidepool: event-log and keyed-stream analytics on Spark DataFrames.

Subpackages:
    sources    -- readers and writers: tables, text folders, message logs, JDBC.
    functions  -- column expressions: strict number and date parsing, tokenizers, JSON decoding.
    operators  -- DataFrame -> DataFrame building blocks: windows, rankings, ordered scans,
                  count blocks, window and interval joins, sketches.
    plans      -- the batch jobs, one function (spark, folder) -> DataFrame per job.
    streaming  -- Structured Streaming forms of the jobs, with checkpoints for restart.
"""

__version__ = "0.1.0"
