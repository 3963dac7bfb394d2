"""Composed jobs: load runs, publishing, and the entry points that run them over a data folder."""
