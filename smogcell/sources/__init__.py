"""Readers and writers: landed JSON envelopes, Parquet layers and the SQL catalog."""
