"""Graph algorithms over navigation and identity links.

All use iterative joins and aggregations. Each iteration is materialized in the shared scratch
folder, which truncates lineage and limits recomputation after an executor failure to that
executor's share of one iteration.
"""
