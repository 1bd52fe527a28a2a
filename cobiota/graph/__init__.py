"""Graph algorithms that run on all networks at once: hubs, components, cores, modules and centrality.

The iterative algorithms batch networks of bounded size into bundles (:mod:`cobiota.graph.bundles`), which need a single
shuffle regardless of the iteration count. Larger networks are processed as one distributed graph
(:mod:`cobiota.graph.spread`), using message passing along its edges until convergence. No network has to fit in a
single task.
"""
