"""Batch jobs that load and maintain a lake. All of them are safe to rerun."""
