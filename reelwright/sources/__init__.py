"""Readers and writers: files, view stores, versioned tables, topics and the poster service."""
