"""DataFrame transformations that clean and join the three sources."""
