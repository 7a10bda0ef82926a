"""Readers and writers: tables, topics, landing folders and feed endpoints."""
