"""DataFrame transformations. Each processes all studies or networks in a single query plan."""
