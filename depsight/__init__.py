"""depsight: package-ecosystem security analytics as Spark DataFrame jobs.

The library turns landed package-index, dependency, download, repository and
security-scan tables into study cohorts, dependency graphs, lag metrics,
per-package features, and statistical estimates of how security practices
relate to security outcomes.
"""

__version__ = "0.1.0"
