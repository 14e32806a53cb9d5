"""reviewlake: Spark jobs for analysing product reviews at catalog scale.

Composable DataFrame operators ingest and clean review dumps, sample them
repeatably, rank products and brands by quality, profile ratings and text,
mine complaint topics, train sentiment classifiers and build per-product
risk reports. ``reviewlake.plans`` binds the operators to stored tables.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
