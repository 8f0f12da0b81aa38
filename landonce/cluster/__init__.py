"""Cluster utilities for shared storage, concurrent jobs and task sizing."""
