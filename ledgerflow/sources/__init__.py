"""Readers and writers: landed tables, topic logs, CSV snapshots, catalog tables, HTTP."""
