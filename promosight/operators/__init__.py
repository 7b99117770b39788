"""DataFrame-in, DataFrame-out analyses of promotion data."""
