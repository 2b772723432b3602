"""Readers and writers: feed and capture tables, the catalogue, landed pages."""
