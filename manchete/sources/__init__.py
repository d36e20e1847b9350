"""Readers and writers at the edges: layer tables, landed feeds, JDBC, chat delivery."""
