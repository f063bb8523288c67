"""Structured Streaming jobs over the order feed and customer exports.

Every job reads landed rows as a file stream, keeps its progress and state
in a checkpoint folder and writes a sink table. Sinks written through
``foreachBatch`` land in one folder per micro-batch id, overwritten on
replay, so a micro-batch that runs again after a failure changes nothing;
readers combine the batch folders (merge on read).
"""
