"""DataFrame-to-DataFrame transformations.

Operators are independent of storage paths and run dates. Most take `by`, a list of grouping
columns, so that one call handles many experiments, segments or series.
"""
