"""Restart-safe Structured Streaming jobs built on the batch operators.

Every job reads a topic (Kafka, or a landing folder of topic-dump Parquet files), keeps its
state and source position in a checkpoint under ``spark.checkpoint.dir``, and publishes absolute
results through ``foreachBatch`` into an ``UpsertTable`` whose folders are keyed by batch id, so a
replayed batch rewrites the same folder and a restart never double counts.
"""
