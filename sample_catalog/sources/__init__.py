"""Readers and writers: record tables, dictionary, vocabulary, object listing files, snapshots."""
