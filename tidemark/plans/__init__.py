"""Jobs (refine, dimension load, batch cycle) and the named queries built on them."""
