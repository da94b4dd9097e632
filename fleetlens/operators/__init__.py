"""DataFrame -> DataFrame building blocks, grouped by pipeline."""
