"""retail_marts: retail landing files and topic messages to validated silver tables and
gold KPI marts, on Spark DataFrames, Spark SQL and Structured Streaming.

Entry points: ``plans.reports`` (reports over a folder of raw feeds), ``plans.jobs``
(stored loads, gold publishing and the scheduled end-to-end refresh) and the building
blocks in ``sources``, ``operators``, ``functions`` and ``streaming``.
"""
