"""Readers and writers: the outcome feed, delimited text, stored tables and JDBC."""
