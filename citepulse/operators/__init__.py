"""DataFrame -> DataFrame steps of the attention pipeline."""
