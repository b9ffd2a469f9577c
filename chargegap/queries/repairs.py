"""Proposed repairs for city names, ZIP codes and coordinates, and their impact."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chargegap.operators import city_repair, record_repair, summaries
from chargegap.queries import sql_text as sql
from chargegap.queries.counties import SUPPLY_TOTALS
from chargegap.queries.stations import STATIONS_CLEAN_SQL, stations_clean
from chargegap.sources.tables import load, load_geography


def city_spelling_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map city names to canonical spellings so that typos don't split a city across groups."""
    return city_repair.find_city_repairs(stations_clean(spark, data_dir))


def region_summary_repaired(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the region summary after correcting misspelled city names."""
    repairs = city_spelling_repair(spark, data_dir)
    stations = city_repair.apply_city_repairs(stations_clean(spark, data_dir), repairs)
    return summaries.port_summary(stations, "region")


def zip_repair_gain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the ports each county would gain from normalizing malformed ZIP and FIPS codes."""
    stations = stations_clean(spark, data_dir)
    return record_repair.zip_repair_gain(stations, *load_geography(spark, data_dir))


def coordinate_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose corrections for missing, malformed or out-of-bounds station coordinates."""
    return record_repair.propose_coordinate_repairs(
        load(spark, data_dir, "raw_stations")
    )


def _five_digit_code_sql(text: str) -> str:
    trimmed = sql.strip_whitespace(text)
    return rf"""CASE WHEN regexp_full_match({trimmed}, '\d{{5}}[- ]?\d{{4}}') THEN {trimmed}[:5]
                     WHEN regexp_full_match({trimmed}, '\d{{3,5}}(\.0+)?')
                         THEN lpad(split_part({trimmed}, '.', 1), 5, '0')
                     ELSE {text} END"""


def _in_box_sql(latitude: str, longitude: str) -> str:
    return f"coalesce({latitude} BETWEEN 32 AND 42 AND {longitude} BETWEEN -125 AND -114, false)"


def _lenient_number_sql(text: str) -> str:
    return sql.parse_number(f"replace(replace({text}, ',', '.'), '°', '')")


ZIP_REPAIR_GAIN_SQL = sql.with_ctes(
    """SELECT county, coalesce(ports_total, 0) AS ports_total,
              coalesce(found_rows, 0) AS recovered_rows, coalesce(found_ports, 0) AS recovered_ports
       FROM supply FULL JOIN found USING (county)""",
    stations=STATIONS_CLEAN_SQL,
    supply=SUPPLY_TOTALS,
    lost=f"""SELECT {_five_digit_code_sql("zip")} AS zip, {sql.TOTAL_PORTS} AS ports
             FROM stations ANTI JOIN (FROM zip_crosswalk JOIN counties USING (county_fips))
             USING (zip)""",
    links=f"""SELECT DISTINCT {_five_digit_code_sql("zip")} AS zip, county
              FROM zip_crosswalk link JOIN counties
              ON {_five_digit_code_sql("link.county_fips")} = {_five_digit_code_sql("counties.county_fips")}""",
    found="""SELECT county, count(*) AS found_rows, sum(ports)::BIGINT AS found_ports
             FROM lost JOIN links USING (zip) GROUP BY county""",
)

COORDINATE_REPAIR_SQL = sql.with_ctes(
    """SELECT id, raw_latitude, raw_longitude,
              CASE repair WHEN 'notation' THEN north WHEN 'swapped' THEN east WHEN 'sign' THEN north
                          ELSE centre_north END AS latitude,
              CASE repair WHEN 'notation' THEN east WHEN 'swapped' THEN north WHEN 'sign' THEN -east
                          ELSE centre_east END AS longitude,
              repair
       FROM judged""",
    parsed=f"""SELECT id, zip, latitude AS raw_latitude, longitude AS raw_longitude,
                      {_in_box_sql(sql.parse_number("latitude"), sql.parse_number("longitude"))} AS on_map,
                      {_lenient_number_sql("latitude")} AS north, {_lenient_number_sql("longitude")} AS east
               FROM raw_stations""",
    centres="""SELECT zip, avg(north) AS centre_north, avg(east) AS centre_east
               FROM parsed WHERE on_map GROUP BY zip""",
    judged=f"""SELECT *, CASE WHEN {_in_box_sql("north", "east")} THEN 'notation'
                              WHEN {_in_box_sql("east", "north")} THEN 'swapped'
                              WHEN {_in_box_sql("north", "-east")} THEN 'sign'
                              WHEN centre_north IS NOT NULL THEN 'zip_centre'
                              ELSE 'none' END AS repair
               FROM parsed LEFT JOIN centres USING (zip) WHERE NOT on_map""",
)
