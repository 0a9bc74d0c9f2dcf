"""DataFrame-in, DataFrame-out operators of the corpus preparation work."""
