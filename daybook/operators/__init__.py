"""DataFrame-to-DataFrame transformations that persist no data beyond the current run."""
