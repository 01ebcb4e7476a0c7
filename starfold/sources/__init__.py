"""Readers and writers: the landed tables, staging, snapshots and clustered layouts."""
