"""Declared schemas of the input tables.

Reading with a declared schema skips schema inference over file footers and fails
early when a feed changes shape.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


_ENTITY_YEAR = (("entity_id", LongType()), ("year", IntegerType()))

OBSERVATIONS = _schema(
    ("series_code", StringType()),
    ("source", StringType()),
    ("entity_id", LongType()),
    ("year", IntegerType()),
    ("value", DoubleType()),
    ("revised_at", TimestampNTZType()),
)

CAPITAL_ADDITIONS = _schema(
    *_ENTITY_YEAR,
    ("annual_increase_cost_price_musd", DoubleType()),
    ("cost_index_1880eq100", DoubleType()),
    ("annual_increase_1880usd_musd", DoubleType()),
)

EMPLOYMENT = _schema(*_ENTITY_YEAR, ("employment_thousands", DoubleType()))

OUTPUT_INDEX = _schema(*_ENTITY_YEAR, ("manufacturing_output_index", DoubleType()))

PRICE_INDEXES = _schema(
    *_ENTITY_YEAR,
    ("price_mfg_index", DoubleType()),
    ("price_all_commodities_index", DoubleType()),
)

VALUE_PRODUCTIVITY = _schema(*_ENTITY_YEAR, ("value_product_per_worker_index", DoubleType()))

CAPITAL_COMPONENTS = _schema(
    *_ENTITY_YEAR,
    ("buildings_value_musd", DoubleType()),
    ("buildings_pct_total_capital", DoubleType()),
    ("machinery_value_musd", DoubleType()),
    ("machinery_pct_total_capital", DoubleType()),
    ("specified_capital_goods_value_musd", DoubleType()),
)

WAGES = _schema(
    *_ENTITY_YEAR,
    ("real_wages_index", DoubleType()),
    ("business_annals_note", StringType()),
    ("value_product_per_worker_index", DoubleType()),
)

BUSINESS_ANNALS = _schema(*_ENTITY_YEAR, ("business_annals_note", StringType()))

SERIES_REGISTRY = _schema(
    ("series_id", StringType()),
    ("table_name", StringType()),
    ("column_name", StringType()),
    ("raw", BooleanType()),
    ("description", StringType()),
    ("unit", StringType()),
)

SCENARIOS = _schema(
    ("scenario", StringType()),
    ("base_year", IntegerType()),
    ("factor", StringType()),
    ("layout", StringType()),
    ("table_name", StringType()),
    ("column_name", StringType()),
    ("source", StringType()),
    ("series_code", StringType()),
)

LINEITEM = _schema(
    ("l_orderkey", LongType()),
    ("l_partkey", LongType()),
    ("l_suppkey", LongType()),
    ("l_linenumber", IntegerType()),
    ("l_quantity", DoubleType()),
    ("l_extendedprice", DoubleType()),
    ("l_discount", DoubleType()),
    ("l_tax", DoubleType()),
    ("l_returnflag", StringType()),
    ("l_linestatus", StringType()),
    ("l_shipdate", TimestampNTZType()),
)

SUPPLIER = _schema(
    ("s_suppkey", LongType()),
    ("s_name", StringType()),
    ("s_nationkey", IntegerType()),
    ("s_acctbal", DoubleType()),
)

# The wide tables, one row per entity and year, by table name.
WIDE_TABLES = {
    "capital_additions": CAPITAL_ADDITIONS,
    "employment": EMPLOYMENT,
    "output_index": OUTPUT_INDEX,
    "price_indexes": PRICE_INDEXES,
    "value_productivity": VALUE_PRODUCTIVITY,
    "capital_components": CAPITAL_COMPONENTS,
    "wages": WAGES,
    "business_annals": BUSINESS_ANNALS,
}

SCHEMAS = {
    **WIDE_TABLES,
    "observations": OBSERVATIONS,
    "series_registry": SERIES_REGISTRY,
    "scenarios": SCENARIOS,
    "lineitem": LINEITEM,
    "supplier": SUPPLIER,
}
