"""Readers and writers of the stored tables and landed payloads."""
