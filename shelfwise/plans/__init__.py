"""Runnable jobs: read the tables under a folder, run a report, store what it must store."""
