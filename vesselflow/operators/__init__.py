"""DataFrame transformations, independent of the storage layer.

A join input is broadcast only when its size is known: by Spark below the auto-broadcast threshold,
or by ``skew.broadcast_if_small`` after a count. Otherwise Spark shuffles and splits skewed partitions.
"""
