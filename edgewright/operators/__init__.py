"""DataFrame-to-DataFrame steps: extract, clean, merge, endpoint checks, raw-file parsing, repair
and profiles."""
