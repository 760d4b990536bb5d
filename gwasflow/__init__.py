"""gwasflow: GWAS summary-statistics cleaning and polygenic scoring on Spark.

The library validates and cleans genome-wide association summary statistics,
harmonises them to a reference panel (genome build, strand and allele order),
applies ordered quality filters, and turns the cleaned effects into
per-sample polygenic scores.  Every step is a DataFrame transformation that
processes all studies of a table in one Spark plan.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
