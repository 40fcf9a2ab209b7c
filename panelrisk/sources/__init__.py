"""Readers and writers. No writer overwrites or removes existing data."""
