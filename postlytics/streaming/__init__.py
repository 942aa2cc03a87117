"""Structured Streaming jobs. Each job reads a message stream, does its work in
``foreachBatch`` and writes the micro-batch's tables under the batch id before recording the
batch as committed, so a replayed micro-batch is skipped and readers only see committed
versions."""
