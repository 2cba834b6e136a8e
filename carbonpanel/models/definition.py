"""Classes for declaring models as views or as materialized tables."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from carbonpanel.operators.repeating import repeat_rows_sql
from carbonpanel.quality.checks import AcceptedRange, Check
from carbonpanel.storage.relations import Table, View
from carbonpanel.storage.warehouse import Warehouse

# Intended grain of every model except the country dimension.
GRAIN = ["country_code", "reference_year"]

# Row count of each model published so far in a build; None for views.
RowCounts = dict[str, int | None]


@dataclass(frozen=True, kw_only=True)
class _BaseModel:
    name: str
    layer: str
    description: str
    inputs: tuple[str, ...]
    checks: tuple[Check, ...]

    @property
    def ranges(self) -> list[AcceptedRange]:
        return [check for check in self.checks if isinstance(check, AcceptedRange)]


@dataclass(frozen=True, kw_only=True)
class ViewModel(_BaseModel):
    """A non-materialized model whose `query` references each input with a `{name}` placeholder."""

    query: str

    def sql(self, spark: SparkSession) -> str:
        return self.query

    def apply(self, *inputs: DataFrame) -> DataFrame:
        """Run the view's query against DataFrames instead of published relations."""
        spark = inputs[0].sparkSession
        return spark.sql(self.sql(spark), **dict(zip(self.inputs, inputs, strict=True)))

    def relation(self, warehouse: Warehouse) -> View:
        return warehouse.view(self.layer, self.name)

    def publish(
        self,
        warehouse: Warehouse,
        inputs: Mapping[str, Table | View],
        run_time: datetime,
        row_counts: RowCounts,
    ) -> None:
        sql_names = {name: relation.sql_name for name, relation in inputs.items()}
        self.relation(warehouse).publish(self.sql(warehouse.spark).format(**sql_names))


@dataclass(frozen=True, kw_only=True)
class CountedViewModel(ViewModel):
    """A view whose `query` collapses duplicate rows and records their count in `copies`.

    The published view selects `columns` and repeats each row `copies` times. Downstream models
    read the aggregated form, `<name>_counted`. It omits the `detail` columns, which otherwise fill
    the query's `{detail}` placeholder, so far more rows can be collapsed.
    """

    columns: tuple[str, ...]
    detail: tuple[str, ...]

    @property
    def counted(self) -> ViewModel:
        return ViewModel(
            name=f"{self.name}_counted",
            layer=self.layer,
            description=self.description,
            inputs=self.inputs,
            checks=(),
            query=self.query.replace("{detail}", ""),
        )

    def sql(self, spark: SparkSession) -> str:
        detail_query = self.query.replace(
            "{detail}", "".join(f"{name}, " for name in self.detail)
        )
        num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
        return repeat_rows_sql(
            detail_query, "copies", ", ".join(self.columns), GRAIN, num_partitions
        )

    def publish(
        self,
        warehouse: Warehouse,
        inputs: Mapping[str, Table | View],
        run_time: datetime,
        row_counts: RowCounts,
    ) -> None:
        self.counted.publish(warehouse, inputs, run_time, row_counts)
        super().publish(warehouse, inputs, run_time, row_counts)


@dataclass(frozen=True, kw_only=True)
class TableModel(_BaseModel):
    """A materialized model, built by `compute` from the input DataFrames and the run time.

    `passed_on` lists the columns read by downstream models, if any. During a build, `compute` also
    receives the row count of each input in `sized_by`, or None if an earlier build wrote it.
    """

    compute: Callable[..., DataFrame]
    passed_on: tuple[str, ...] = ()
    sized_by: tuple[str, ...] = ()

    def relation(self, warehouse: Warehouse) -> Table:
        return warehouse.table(self.layer, self.name)

    def publish(
        self,
        warehouse: Warehouse,
        inputs: Mapping[str, Table | View],
        run_time: datetime,
        row_counts: RowCounts,
    ) -> int:
        """Overwrite the table and return its row count."""
        input_dfs = (inputs[name].read() for name in self.inputs)
        df = self.compute(*input_dfs, run_time, *map(row_counts.get, self.sized_by))
        return self.relation(warehouse).replace_and_count(df)


Model = ViewModel | TableModel
