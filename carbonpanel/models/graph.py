"""Registry and dependency graph of the eight models."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from carbonpanel.models import intermediate, marts, staging
from carbonpanel.models.definition import CountedViewModel, Model, TableModel, ViewModel
from carbonpanel.operators.bounded import create_small_df
from carbonpanel.sources.tables import (
    CO2_RAW,
    DEFAULT_RUN_TIME,
    INDICATORS_RAW,
    SCHEMAS,
    read_landed,
)
from carbonpanel.storage.relations import Table, View
from carbonpanel.storage.scratch import materialize
from carbonpanel.storage.warehouse import MODEL_LAYERS, RAW, Warehouse

SOURCES = (CO2_RAW, INDICATORS_RAW)

# In topological order: every model comes after its inputs.
MODELS: dict[str, Model] = {
    model.name: model
    for model in (
        staging.STG_CO2,
        staging.STG_INDICATORS,
        intermediate.INT_CO2_BY_SOURCE,
        intermediate.INT_COUNTRIES_PROFILE,
        marts.FCT_CO2_EMISSIONS,
        marts.FCT_EMISSIONS_TREND,
        marts.FCT_COUNTRY_RANKING,
        marts.DIM_COUNTRY,
    )
}


def get_direct_dependents(name: str) -> list[str]:
    """Return the models that depend directly on a source or model."""
    return [model.name for model in MODELS.values() if name in model.inputs]


def upstream(name: str) -> set[str]:
    """Return all sources and models that `name` depends on, directly or transitively."""
    inputs = MODELS[name].inputs if name in MODELS else ()
    return set(inputs).union(*map(upstream, inputs))


def get_upstream_sources(name: str) -> list[str]:
    """Return the raw tables upstream of `name`."""
    return [source for source in SOURCES if source in upstream(name)]


def downstream(name: str) -> set[str]:
    """Return all models that depend on `name`, directly or transitively."""
    return set(get_direct_dependents(name)).union(
        *map(downstream, get_direct_dependents(name))
    )


def select(*selectors: str) -> list[Model]:
    """Select models by layer or model name, in dependency order. Defaults to all models.

    `+name` also selects upstream models, and `name+` also selects downstream models.
    """
    selected = set() if selectors else set(MODELS)
    for selector in selectors:
        target = selector.strip("+")
        names = [
            model.name
            for model in MODELS.values()
            if target in (model.name, model.layer)
        ]
        if not names:
            raise ValueError(
                f"{target!r} is none of {', '.join([*MODEL_LAYERS, *MODELS])}"
            )
        selected.update(names)
        if selector.startswith("+"):
            selected.update(*map(upstream, names))
        if selector.endswith("+"):
            selected.update(*map(downstream, names))
    return [model for model in MODELS.values() if model.name in selected]


def group_by_dependency_level(models: Sequence[Model]) -> list[list[Model]]:
    """Group models, layer by layer, so that each group depends only on earlier groups."""
    if not models:
        return []
    dependencies = {name for model in models for name in model.inputs}
    last_layer = [model for model in models if model.layer == models[-1].layer]
    leaf_models = [model for model in last_layer if model.name not in dependencies]
    return [
        *group_by_dependency_level(
            [model for model in models if model not in leaf_models]
        ),
        leaf_models,
    ]


def relation(warehouse: Warehouse, name: str) -> Table | View:
    """Return the warehouse table or view for a source or model."""
    return (
        MODELS[name].relation(warehouse)
        if name in MODELS
        else warehouse.table(RAW, name)
    )


def get_input_relation(warehouse: Warehouse, name: str) -> Table | View:
    """Return the relation that downstream models read for a source or model."""
    return (
        _resolve_input_model(name).relation(warehouse)
        if name in MODELS
        else relation(warehouse, name)
    )


def _resolve_input_model(name: str) -> Model:
    model = MODELS[name]
    return model.counted if isinstance(model, CountedViewModel) else model


class ModelFrames:
    """Builds model DataFrames on demand from the two raw DataFrames, without publishing them."""

    def __init__(
        self, co2_raw: DataFrame, indicators_raw: DataFrame, run_time: datetime
    ):
        self._inputs = {CO2_RAW: co2_raw, INDICATORS_RAW: indicators_raw}
        self._run_time = run_time

    def rows(self, name: str) -> DataFrame:
        return self._derive(MODELS[name])

    def _derive(self, model: Model) -> DataFrame:
        input_dfs = [self._as_input(source) for source in model.inputs]
        if isinstance(model, ViewModel):
            return model.apply(*input_dfs)
        return model.compute(*input_dfs, self._run_time)

    def _as_input(self, name: str) -> DataFrame:
        """Return the input for downstream models, materializing `passed_on` columns only once."""
        if name not in self._inputs:
            model = _resolve_input_model(name)
            df = self._derive(model)
            if isinstance(model, TableModel) and model.passed_on:
                df = materialize(df.select(*model.passed_on))
            self._inputs[name] = df
        return self._inputs[name]


def load_model_frames(
    spark: SparkSession, data_dir: str, run_time: datetime = DEFAULT_RUN_TIME
) -> ModelFrames:
    """Create `ModelFrames` from the raw tables in a landing directory."""
    return ModelFrames(
        *(read_landed(spark, data_dir, source) for source in SOURCES), run_time
    )


def create_empty_model_df(spark: SparkSession, name: str) -> DataFrame:
    """Return an empty DataFrame with a model's schema."""
    source_dfs = (create_small_df(spark, [], SCHEMAS[source]) for source in SOURCES)
    return ModelFrames(*source_dfs, DEFAULT_RUN_TIME).rows(name)
