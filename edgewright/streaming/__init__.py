"""Incremental versions of the evidence roll-up, the directed edges and the raw-line ingest, fed
by files landing in a folder."""
