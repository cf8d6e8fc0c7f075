"""Card payment analytics and fraud detection on Spark.

Sub-packages:

- ``functions``: column expressions (hours, ages, distances, exact rates, SQL text rules).
- ``sources``: typed reads and writes of the payment table, the raw payment feed and databases.
- ``operators``: DataFrame-to-DataFrame building blocks (reports, per-card sequences,
  distributions, data quality, features, models, metrics, ad-hoc SQL).
- ``plans``: whole jobs that read a data folder, run operators and store their outputs.
- ``streaming``: the same reports and loads as Structured Streaming queries.
"""
