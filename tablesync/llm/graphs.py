"""Connected components and stored tables, as the corpus operators use them."""

from tablesync.operators.graphs import components, stored

__all__ = ["components", "stored"]
