"""Host graph analysis: reachability, centrality, community detection and similarity.

Iterative jobs checkpoint their state to shared storage, which truncates lineage and limits
recomputation after an executor failure to at most one step.
"""
