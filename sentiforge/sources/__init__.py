"""Readers and writers: stored tables, landing folders and the CSV hand-off."""
