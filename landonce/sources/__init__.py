"""Readers for input tables, landing folders, zip archives, JSON documents and commit logs."""
