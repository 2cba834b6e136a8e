"""Initialize a warehouse from raw tables in an external landing directory."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from carbonpanel.sources.tables import SCHEMAS, landed_path
from carbonpanel.storage.warehouse import DEV, RAW, Warehouse


def register_raw_tables(warehouse: Warehouse, data_dir: str, *table_names: str) -> None:
    """Register landed tables in the warehouse's raw layer. Jobs never modify the landed files."""
    for name in table_names:
        schema = StructType.fromDDL(SCHEMAS[name])
        warehouse.table(RAW, name).adopt(landed_path(data_dir, name), schema)


def create_sandbox_warehouse(
    spark: SparkSession, data_dir: str, *table_names: str, target: str = DEV
) -> Warehouse:
    """Create a warehouse scoped to this Spark application and register the given landed tables."""
    warehouse = Warehouse.sandbox(spark, target)
    register_raw_tables(warehouse, data_dir, *table_names)
    return warehouse
