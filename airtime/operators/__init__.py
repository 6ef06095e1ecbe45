"""DataFrame-to-DataFrame building blocks of scoring and audience selection."""
