"""DataFrame-to-DataFrame building blocks of the experiment analysis."""
