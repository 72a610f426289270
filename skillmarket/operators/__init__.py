"""DataFrame-to-DataFrame transformations. None of them modifies its input tables."""
