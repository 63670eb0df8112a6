"""wardlake: hospital encounter and claims analytics on Apache Spark.

Raw patient, provider, encounter, diagnosis, claim and adjudication tables are
cleaned into a staging zone and turned into curated reporting marts
(30-day readmissions, claim costs by diagnosis and insurer, length of stay by
diagnosis and admission type) plus a set of operational, data-quality,
streaming and modelling jobs. Everything is expressed with the DataFrame API so
Catalyst plans it and the work scales out with the cluster.
"""

__all__ = ["schemas"]
