"""Readers and writers: landing rows, CSV deliveries, document files, tables."""
