"""Names, schemas and readers for the Parquet tables in the landing folder."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

# Default timestamp of the daily run that queries over a landing folder simulate.
DEFAULT_RUN_TIME = datetime(2026, 3, 1, 6, tzinfo=UTC)

CO2_CSV_LINES = "co2_csv_lines"
CO2_RAW = "co2_raw"
CO2_REVISIONS = "co2_revisions"
INDICATOR_PAGES = "indicator_pages"
INDICATOR_RECORDS = "indicator_records"
INDICATORS_RAW = "indicators_raw"

LOADED_AT = "_ingested_at"
CO2_KEY = ["iso_code", "year"]
INDICATOR_KEY = ["country_code", "year"]

# The numeric columns of the CO2 download that the models use, in the publisher's order.
CO2_MEASURES = (
    "population",
    "gdp",
    "co2",
    "co2_per_capita",
    "co2_per_gdp",
    "coal_co2",
    "oil_co2",
    "gas_co2",
    "land_use_change_co2",
    "other_industry_co2",
    "consumption_co2",
    "consumption_co2_per_capita",
    "trade_co2",
    "share_global_co2",
    "co2_per_unit_energy",
)

# Maps the indicator API's series codes to column names.
INDICATOR_COLUMNS = {
    "EG.FEC.RNEW.ZS": "renewable_energy_pct",
    "EG.ELC.RNEW.ZS": "renewable_electricity_pct",
    "EG.USE.PCAP.KG.OE": "energy_use_per_capita_kgoe",
    "EG.ELC.ACCS.ZS": "electricity_access_pct",
    "SP.URB.TOTL.IN.ZS": "urban_population_pct",
}
INDICATOR_CODES = {column: code for code, column in INDICATOR_COLUMNS.items()}
INDICATORS = tuple(INDICATOR_CODES)

# The indicator that supplies the country name when records are pivoted to wide rows.
COUNTRY_NAME_INDICATOR = "renewable_energy_pct"


def _double_columns_ddl(columns: tuple[str, ...]) -> str:
    return ", ".join(f"{column} DOUBLE" for column in columns)


_CO2_ROW = f"country STRING, iso_code STRING, year BIGINT, {_double_columns_ddl(CO2_MEASURES)}, {LOADED_AT} TIMESTAMP"

SCHEMAS = {
    CO2_CSV_LINES: "line_id BIGINT, file_name STRING, line STRING",
    CO2_RAW: _CO2_ROW,
    CO2_REVISIONS: f"revision_id BIGINT, released_at TIMESTAMP, withdrawn BOOLEAN, {_CO2_ROW}",
    INDICATOR_PAGES: (
        "response_id BIGINT, fetch_id BIGINT, indicator_code STRING, page_no INT, "
        "http_status INT, fetched_at TIMESTAMP, body STRING"
    ),
    INDICATOR_RECORDS: (
        "record_id BIGINT, indicator STRUCT<id: STRING, value: STRING>, "
        "country STRUCT<id: STRING, value: STRING>, countryiso3code STRING, date STRING, "
        "value DOUBLE, fetched_at TIMESTAMP"
    ),
    INDICATORS_RAW: (
        f"country_code STRING, country_name STRING, year BIGINT, {_double_columns_ddl(INDICATORS)}, "
        f"{LOADED_AT} TIMESTAMP"
    ),
}


def landed_path(data_dir: str, table: str) -> str:
    """Return a table's path in the landing folder, either a Parquet file or a folder of them."""
    return f"{data_dir}/{table}.parquet"


def read_parquet(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read Parquet with the table's declared schema to avoid inferring it from file footers."""
    return spark.read.schema(SCHEMAS[table]).parquet(path)


def read_landed(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table from the landing folder."""
    return read_parquet(spark, landed_path(data_dir, table), table)
