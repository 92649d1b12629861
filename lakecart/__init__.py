"""lakecart: an online store's data platform as composable Spark jobs.

Landed source extracts and a clickstream are cleaned into silver tables,
checked at a quality gate, aggregated into gold, modelled as a star schema
with finance, marketing and product marts, and summarised in reports.
Every transform is a plain ``DataFrame -> DataFrame`` function; reading and
writing happen at the edges in :mod:`lakecart.sources` and the jobs in
:mod:`lakecart.plans` and :mod:`lakecart.streaming` compose them.
"""

__version__ = "0.1.0"
