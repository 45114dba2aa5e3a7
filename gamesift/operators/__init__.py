"""DataFrame transformations. They take DataFrames and parameters, and do not depend on paths or the current time.

Most are lazy. A few eagerly compute a small intermediate result to avoid recomputing it.
"""
