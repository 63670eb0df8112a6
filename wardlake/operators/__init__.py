"""DataFrame -> DataFrame operators.

Most are lazy transformations that Catalyst plans as a whole, pushing filters
and column pruning through a job. A few need a small eager step and say so:
the ordered helpers in ``sequence`` first count rows per key to find hot keys,
and row numbering, patient linking and k-means checkpoint intermediate tables to
the shared checkpoint directory. Writing tables is left to ``wardlake.plans``
and ``wardlake.streaming``.
"""
