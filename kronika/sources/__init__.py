"""Readers and writers for stored tables and files, and the checkpoint folder."""
