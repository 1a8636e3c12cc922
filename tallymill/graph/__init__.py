"""Graph algorithms implemented with DataFrame joins and aggregations.

``nodes`` has a unique bigint column ``node``. ``edges`` has distinct (``src``, ``dst``) pairs and
no self-loops. Both are scanned many times, so they should be materialized.

Iterations are written to the shared checkpoint directory, so losing an executor recomputes at most
one of them. Messages to high-degree nodes are pre-aggregated before each shuffle.
"""
