"""DataFrame-to-DataFrame transformations that neither read sources nor write outputs.

Most are lazy and only build a query plan. Those that need group sizes up front, or reuse an
intermediate result, trigger a Spark job when called.
"""
