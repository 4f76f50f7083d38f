"""Readers and writers: lake layers, topic records, control logs, JDBC export."""
