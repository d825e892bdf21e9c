"""Readers and writers for topics, archives, serving tables and recorded datasets."""
