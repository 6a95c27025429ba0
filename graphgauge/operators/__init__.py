"""Graph operators, implemented as DataFrame transformations.

The operators share three table schemas.

* **Edges**: ``src, dst``, or ``low_id, high_id`` for undirected edges.
* **Arcs**: ``id, neighbor``, with one row per edge endpoint.
* **Adjacency lists**: ``id, degree, start, neighbors, labels``. Each row holds a chunk of one
  vertex's list beginning at offset ``start``, and ``degree`` is the length of the full list. A hub
  spans several rows, and every vertex has exactly one row with ``start = 0``. Stored adjacency
  lists also have a ``block`` column.
"""
