"""DataFrame-to-DataFrame operators of the betting domain and the generic
keyed-stream operators beneath them."""
