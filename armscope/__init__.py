"""armscope: A/B experiment analytics on Spark.

From a raw clickstream and an order system's line items, assign each visitor to the arm of
its first exposure, keep valid traffic, and compute the funnel, revenue, behavioural
segments, scroll reach, device breakdown and a decomposition of the revenue-per-user gap
between arms – as DataFrame transforms that run unchanged from a laptop to a cluster.
"""

from armscope.config import DEFAULT, ExperimentConfig

__all__ = ["DEFAULT", "ExperimentConfig"]
