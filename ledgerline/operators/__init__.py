"""DataFrame-to-DataFrame steps of the books."""
