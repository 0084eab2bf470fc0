"""DataFrame-to-DataFrame steps of the catalog model."""
