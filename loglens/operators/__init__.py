"""DataFrame-to-DataFrame building blocks: parse, classify, count, rank and detect."""
