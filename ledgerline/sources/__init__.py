"""Readers for the change feed and the sharded table families."""
