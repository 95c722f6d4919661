"""A fitted model kept up to date batch by batch, at the cost of what a batch changes.

The stored model has three parts under one location: the current observations, the estimates and the
series.  A batch of newly published rows is resolved against the current observations of the entities it
names; entities whose assembled inputs differ afterwards are fitted again, and only their rows are
written.  The batch joins the observations last.  So a refresh that stopped part way finds the same changes
when it runs again, and a batch that was applied before changes nothing.

Estimates and series are logs (see :mod:`factorpanel.sources.run_log`): an entity's rows are those of the
newest run that names it.  An entity that has lost its inputs is named by a row without values.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from factorpanel.plans import production as model
from factorpanel.session import checkpoint_dir
from factorpanel.sources import current_store, run_log

ENTITY = ("entity_id",)
PARAMETERS = ("alpha", "scale", "n_obs")
_SCHEMAS = {
    "estimates": "entity_id bigint, alpha double, scale double, n_obs bigint",
    "series": "entity_id bigint, year int, " + ", ".join(f"{c} double" for c in model.MODEL_COLUMNS),
}
_BATCH = "_batch"
_PRESENT = "_present"


def _read_rows(spark: SparkSession, runs: list[run_log.Run], part: str) -> DataFrame:
    """Each entity's rows from the newest of some runs that names it, markers of lost entities included."""
    schema = f"{_SCHEMAS[part]}, {_PRESENT} boolean, {_BATCH} int"
    if not runs:
        return spark.createDataFrame([], schema)
    rows = spark.read.schema(schema).parquet(*(run.path for run in runs))
    if len(runs) == 1:
        return rows
    newest = F.max(_BATCH).over(Window.partitionBy(*ENTITY))
    return rows.withColumn("_newest", newest).where(F.col(_BATCH) == F.col("_newest")).drop("_newest")


def read_model(spark: SparkSession, location: str, part: str) -> DataFrame:
    """The stored ``estimates`` or ``series``; no rows before the first refresh."""
    rows = _read_rows(spark, run_log.live_runs(spark, f"{location}/{part}"), part)
    return rows.where(_PRESENT).drop(_PRESENT, _BATCH)


def _replace_entities(rows: DataFrame, entities: DataFrame, location: str, part: str) -> None:
    """Write ``rows`` as all that the stored part holds of ``entities``."""
    spark = rows.sparkSession
    folder = f"{location}/{part}"
    runs = run_log.live_runs(spark, folder)
    batch = runs[-1].last + 1 if runs else 0
    marked = entities.join(rows.withColumn(_PRESENT, F.lit(True)), list(ENTITY), "left").fillna(False, [_PRESENT])
    run_log.append(marked.withColumn(_BATCH, F.lit(batch)), folder, lambda some: _read_rows(spark, some, part))


def _changed_entities(before: DataFrame, after: DataFrame) -> DataFrame:
    """Entities with a row that only one of two input tables has; NULL equals NULL."""
    columns = ["entity_id", "year", *model.FACTORS]
    both = before.select(*columns, F.lit(-1).alias("side")).unionByName(after.select(*columns, F.lit(1).alias("side")))
    return both.groupBy(*columns).agg(F.sum("side").alias("side")).where("side <> 0").select(*ENTITY).distinct()


def refresh_model(batch: DataFrame, location: str, specs: Sequence[tuple], base_year: int) -> DataFrame:
    """Apply a batch of observation rows to the model at ``location``, and report how each affected fit moved.

    ``specs`` describes one scenario of long series, as :func:`~factorpanel.plans.production.assemble_inputs`
    takes it.  The first batch builds the model.  Returns one row for each entity whose inputs changed and
    that has a fit before or after: ``alpha``, ``scale`` and ``n_obs``, each with ``_before`` and ``_after``.
    """
    spark = batch.sparkSession
    checkpoint_dir(spark)
    codes = model.long_codes(specs)
    rows = current_store.candidate_rows(batch.where(F.col("series_code").isin(codes)))
    touched = rows.select(*ENTITY).distinct()
    stored = current_store.read_state(spark, f"{location}/observations", codes).join(touched, list(ENTITY), "left_semi")

    def inputs(state: DataFrame) -> DataFrame:
        return model.assemble_inputs(specs, state.where("NOT ambiguous"), {}).drop("scenario", "base_year").checkpoint()

    before, after = inputs(stored), inputs(current_store.resolved_state(stored.unionByName(rows.select(*stored.columns))))
    changed = _changed_entities(before, after).checkpoint()
    norms = [model.normalize_inputs(x.join(changed, list(ENTITY), "left_semi"), base_year) for x in (before, after)]
    fits = [
        model.production_estimates(norm).select(*ENTITY, *(F.col(c).alias(f"{c}_{state}") for c in PARAMETERS))
        for norm, state in zip(norms, ("before", "after"), strict=True)
    ]
    report = fits[0].join(fits[1], list(ENTITY), "full").checkpoint()
    if not changed.isEmpty():
        present = report.where("n_obs_after IS NOT NULL")
        estimates = present.select(*ENTITY, *(F.col(f"{c}_after").alias(c) for c in PARAMETERS))
        _replace_entities(estimates, changed, location, "estimates")
        _replace_entities(model.production_series(norms[1]), changed, location, "series")
    current_store.merge_observations(batch, f"{location}/observations")
    return report
