"""DataFrame transformations that can be chained with ``DataFrame.transform``.

Most are lazy and only build a query plan. Those that iterate or reuse an intermediate result eagerly
materialize it in the ``workspace``.
"""
