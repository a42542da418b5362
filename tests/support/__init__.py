"""Test data, assertion helpers and reference implementations of the jobs."""
