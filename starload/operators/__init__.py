"""DataFrame operators of the load: typing, keys, lookups, checks and profiles."""
