"""Readers and writers for the inputs the jobs consume."""
