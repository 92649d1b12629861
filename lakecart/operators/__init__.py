"""DataFrame-to-DataFrame transforms of every layer."""
