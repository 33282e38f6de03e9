"""Scheduled and long-running jobs that read from and write to directories."""
