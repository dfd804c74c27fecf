"""Incremental maintenance of the clean readings and their rollups.

``store`` holds the durable state (a log of candidate rows per batch, the
published clean table and rollups); ``upsert`` applies arrival-day batches;
``readings_stream`` runs the same merge from a Structured Streaming source.
"""
