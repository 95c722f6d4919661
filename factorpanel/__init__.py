"""factorpanel: production-function and index-number analytics on panels of annual series.

Every operator is a function from DataFrames to DataFrames built from native Spark
expressions, so one Spark job handles every entity (economy, state, industry, plant)
and every scenario at once.  ``keys`` names the entity columns; the period column
defaults to ``year``.

Layout:

* ``functions``  -- column expressions (rounding, ratios, logs, production output).
* ``sources``    -- declared schemas, table reads, publishing and ingest.
* ``operators``  -- cleaning, windows over entities, joins, regression, data tests,
                    and the merge of revised observations.
* ``plans``      -- the production model, the index and comparison tables, the
                    chart-ready reports and the order-line panel.
* ``streaming``  -- the observation feed applied as a restartable stream.
* ``jobs``       -- one function per named job, taking ``(spark, root)`` where
                    ``root`` is the folder that holds the input tables.
"""

__version__ = "0.1.0"
