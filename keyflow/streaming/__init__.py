"""Structured Streaming forms of the pipelines.

Every job reads its topic folder as a stream with an explicit schema, keeps
its state in a checkpoint folder named after the job (the named state that a
restart restores), and publishes exactly once: either through the Parquet
file sink, whose commit log makes each micro-batch visible once, or through
``foreachBatch`` writing one folder per batch id, which a replayed batch
simply overwrites with the same rows.  ``trigger(availableNow=True)`` runs a
bounded replay to the end of the available input and stops.
"""
