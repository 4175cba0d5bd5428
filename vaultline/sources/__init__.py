"""Readers and writers: table folders, change topics, landing bucket, warehouse."""
