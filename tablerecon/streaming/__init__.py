"""Structured Streaming forms of refinement and reconciliation.

Both jobs are stateless per row, so they need no watermark: a late row is
processed like any other. Progress lives in a checkpoint folder. Refinement
goes to a file sink, whose commit log makes every input row appear exactly
once in the output; bank-line matching writes each micro-batch to its own
partition of the result table, replaced whole if the batch is run again.
Either way the output does not depend on how the stream is batched, stopped
and restarted.
"""
