"""Readers and writers: broker message logs, the stored views and their SQL table."""
