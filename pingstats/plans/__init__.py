"""Whole jobs: ingest, audit, store maintenance, and ready-to-run jobs over a data folder."""
