"""DataFrame operators of the warehouse: cursor, members, keys, merge, dimensions, facts."""
