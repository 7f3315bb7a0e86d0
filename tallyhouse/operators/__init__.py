"""DataFrame-to-DataFrame transformations.

None modify stored data. A few materialize an intermediate result in scratch space for reuse.
"""
