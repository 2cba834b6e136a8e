"""Business rules shared by all models and analyses.

Each function takes and returns Spark SQL strings, so the same rule can be used in both catalog
views and `selectExpr`.
"""

from __future__ import annotations

FIRST_YEAR = 1990

# Matches OWID's regional aggregate codes. The underscore is a single-character LIKE wildcard.
AGGREGATE_CODE_PATTERN = "OWID_%"

# Energy profiles, and the minimum renewable share (in percent) for the top two.
HIGH_RENEWABLE, TRANSITIONING, FOSSIL_DEPENDENT = ENERGY_PROFILES = (
    "high_renewable",
    "transitioning",
    "fossil_dependent",
)
HIGH_RENEWABLE_MIN_PCT = 50
TRANSITIONING_MIN_PCT = 20

FUELS = ("coal", "oil", "gas")

# Hashed in place of null, so surrogate keys match those generated by the dbt_utils macro.
NULL_KEY_PLACEHOLDER = "_dbt_utils_surrogate_key_null_"


def is_country(code: str) -> str:
    """Check that a code is neither null nor an OWID regional aggregate."""
    return f"({code} IS NOT NULL AND {code} NOT LIKE '{AGGREGATE_CODE_PATTERN}')"


def is_iso3(code: str) -> str:
    """Check that a code has exactly three characters, which need not be ASCII."""
    return f"(char_length({code}) = 3)"


def parse_year(date: str) -> str:
    """Parse a four-digit year. Quarters, months and any other format yield null."""
    return rf"IF({date} RLIKE r'\A[0-9]{{4}}\z', try_cast({date} AS BIGINT), NULL)"


def energy_profile(renewable_pct: str) -> str:
    """Map a renewable share to an energy profile. A null share defaults to fossil dependent."""
    return (
        f"CASE WHEN {renewable_pct} >= {HIGH_RENEWABLE_MIN_PCT} THEN '{HIGH_RENEWABLE}' "
        f"WHEN {renewable_pct} >= {TRANSITIONING_MIN_PCT} THEN '{TRANSITIONING}' "
        f"ELSE '{FOSSIL_DEPENDENT}' END"
    )


def fuel_amount(fuel: str) -> str:
    """Return a staged row's CO2 emissions from one fuel, treating null as zero."""
    return f"coalesce({fuel}_co2_mt, 0D)"


def share_of_co2(amount: str) -> str:
    """Return `amount` as a fraction of a staged row's total CO2, or null if the total is zero."""
    return f"try_divide({amount}, co2_mt)"


def clip(value: str, low: float, high: float) -> str:
    """Clip a value to the range [low, high]. Null becomes `low`."""
    return f"least({high!r}D, greatest({low!r}D, {value}))"


def surrogate_key(*columns: str) -> str:
    """Return the MD5 hex digest of the hyphen-joined values, using a placeholder for nulls."""
    parts = (
        f"coalesce(CAST({column} AS STRING), '{NULL_KEY_PLACEHOLDER}')"
        for column in columns
    )
    return f"md5(concat_ws('-', {', '.join(parts)}))"


# Staged CO2 rows need a positive population for profiles and a CO2 total for emissions by source.
HAS_POPULATION = "population > 0"
HAS_EMISSIONS = "co2_mt IS NOT NULL"

# Measures derived from a staged CO2 row. Fuels are always summed in the same order, so equal inputs
# produce bit-identical shares and tie in rankings.
FOSSIL_CO2 = "(" + " + ".join(map(fuel_amount, FUELS)) + ")"
FOSSIL_SHARE = share_of_co2(FOSSIL_CO2)
TRADE_GAP = "(coalesce(consumption_co2_mt, 0D) - co2_mt)"
GDP_PER_CAPITA = "try_divide(gdp_usd, population)"
MEGATONNES_PER_CAPITA = "try_divide(co2_mt, population)"
TONNES_PER_CAPITA = f"({MEGATONNES_PER_CAPITA} * 1e6)"
EMISSION_ID = surrogate_key("country_code", "reference_year")
