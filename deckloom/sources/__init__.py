"""Readers and writers: input tables, JSON exchange files and the versioned output store."""
