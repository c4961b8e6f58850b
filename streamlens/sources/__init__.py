"""Readers: files, JDBC snapshots, message-system landing, and a partitioned
user-defined stream source."""
