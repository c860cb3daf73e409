"""Travel warehouse loads: the full build, monthly appends and landing."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType

from starline.functions.keys import with_unique_id_after
from starline.operators import quality as Q
from starline.operators.sinks import TableSpec, clear_missing_periods, load_period, read_table, replace_period, write_if_absent, write_partitioned, write_overwrite
from starline.plans import travel as T
from starline.session import freeze, path_exists
from starline.sources import labels as LB

MONTHLY_INFO = TableSpec(T.IMMIGRATION_INFO.name, T.IMMIGRATION_INFO.schema, partition_by=("year", "month"))
MONTHLY_PERSONAL = TableSpec(T.IMMIGRATION_PERSONAL.name, f"{T.IMMIGRATION_PERSONAL.schema}, year double, month double", partition_by=("year", "month"))
MONTHLY_AIRLINE = TableSpec(T.IMMIGRATION_AIRLINE.name, f"{T.IMMIGRATION_AIRLINE.schema}, year double, month double", partition_by=("year", "month"))
YEARLY_DEMOGRAPHICS = TableSpec(T.DEMOGRAPHICS.name, f"{T.DEMOGRAPHICS.schema}, year int", partition_by=("year",))
# How each table that is loaded by month is made of arrivals, and its id column.
MONTHLY = {
    MONTHLY_INFO.name: (T.immigration_info, "immigration_id"),
    MONTHLY_PERSONAL.name: (partial(T.immigration_personal, monthly=True), "personal_id"),
    MONTHLY_AIRLINE.name: (partial(T.immigration_airline, monthly=True), "airline_id"),
}
MONTHLY_TEMPERATURE = TableSpec(T.TEMPERATURE.name, T.TEMPERATURE.schema, partition_by=("year", "month"))
LANDED = TableSpec("arrivals", T.ARRIVALS.schema + ", year int, month int", partition_by=("year", "month"))


def build_warehouse(arrivals: DataFrame, label_text: DataFrame, city_temps: DataFrame, city_demo: DataFrame) -> dict[str, DataFrame]:
    labels = freeze(LB.value_labels(label_text))  # parsed once for the three code tables
    return {
        "immigration_info": T.immigration_info(arrivals),
        "immigration_personal": T.immigration_personal(arrivals),
        "immigration_airline": T.immigration_airline(arrivals),
        "country_codes": LB.country_codes(labels),
        "port_codes": LB.port_codes(labels),
        "state_codes": LB.state_codes(labels),
        "temperature_us": T.temperature_us(city_temps),
        "demographics": T.demographics(city_demo),
    }


def read_stored(spark: SparkSession, dest: str, partition_text: bool = False) -> dict[str, DataFrame]:
    """The eight stored tables. With ``partition_text`` partition values are
    read as text, as stored, instead of being inferred."""
    key = "spark.sql.sources.partitionColumnTypeInference.enabled"
    if not partition_text:
        return {s.name: read_table(spark, f"{dest}/{s.name}", s) for s in T.WAREHOUSE}
    before = spark.conf.get(key)
    spark.conf.set(key, "false")
    try:
        # Resolve the schema now, while inference is off.
        return {s.name: spark.read.parquet(f"{dest}/{s.name}").select("*") for s in T.WAREHOUSE}
    finally:
        spark.conf.set(key, before)


def check_dates(stored_info: DataFrame) -> None:
    types = {f.name: f.dataType for f in stored_info.schema.fields}
    for c in ("arrive_date", "departure_date"):
        if not isinstance(types.get(c), DateType):
            raise ValueError(f"immigration_info.{c} is stored as {types.get(c)}, not as a date")


def run_warehouse(
    spark: SparkSession,
    arrivals: DataFrame,
    label_text: DataFrame,
    city_temps: DataFrame,
    city_demo: DataFrame,
    dest: str,
) -> DataFrame:
    """Build and write the eight tables, check them, return their row counts.

    Each immigration table reads only its own columns of the arrivals.
    immigration_info is replaced and partitioned by state code; the others are
    written only where absent.
    """
    built = build_warehouse(arrivals, label_text, city_temps, city_demo)
    for spec in T.WAREHOUSE:
        df = built[spec.name].select(*spec.columns)
        if spec.partition_by:
            write_partitioned(df, f"{dest}/{spec.name}", spec.partition_by)
        else:
            write_if_absent(df, f"{dest}/{spec.name}")
    stored = read_stored(spark, dest)
    Q.raise_on_failure(Q.check_not_empty(stored), "not_empty")
    check_dates(read_stored(spark, dest, partition_text=True)["immigration_info"])
    return Q.row_counts(stored)


def schema_report(spark: SparkSession, dest: str) -> DataFrame:
    stored = read_stored(spark, dest, partition_text=True)
    check_dates(stored["immigration_info"])
    return Q.check_schema(spark, {s.name: (stored[s.name], s.struct) for s in T.WAREHOUSE})


def _stored_max(spark: SparkSession, path: str, spec: TableSpec, id_col: str):
    if not path_exists(spark, path):
        return None
    return read_table(spark, path, spec).agg(F.max(id_col)).first()[0]


def _month_rows(spark: SparkSession, arrivals: DataFrame, path: str, spec: TableSpec) -> DataFrame:
    build, id_column = MONTHLY[spec.name]
    top = _stored_max(spark, path, spec, id_column)
    return with_unique_id_after(build(arrivals).drop(id_column), id_column, top).select(*spec.columns)


def load_all_months(spark: SparkSession, arrivals: DataFrame, dest: str, spec: TableSpec) -> DataFrame:
    """Load every month found in ``arrivals`` into a stored immigration table, replacing those months only."""
    path = f"{dest}/{spec.name}"
    load_period(_month_rows(spark, arrivals, path, spec), path, spec.partition_by)
    return read_table(spark, path, spec)


def load_month(spark: SparkSession, arrivals: DataFrame, dest: str, spec: TableSpec, year: float, month: float) -> DataFrame:
    """Replace one month of a stored immigration table by its arrivals, also
    if there are none. Ids continue above the stored maximum, so that they stay
    unique within the table."""
    path = f"{dest}/{spec.name}"
    chosen = arrivals.where((F.col("i94yr") == float(year)) & (F.col("i94mon") == float(month)))
    replace_period(_month_rows(spark, chosen, path, spec), path, {"year": year, "month": month})
    return read_table(spark, path, spec)


def load_demographics_year(spark: SparkSession, city_demo: DataFrame, dest: str, year: int) -> DataFrame:
    """Replace one year of the stored demographics by the file's records; other years stay."""
    path = f"{dest}/{YEARLY_DEMOGRAPHICS.name}"
    top = _stored_max(spark, path, YEARLY_DEMOGRAPHICS, "demographic_id")
    rows = with_unique_id_after(T.demographics(city_demo).drop("demographic_id"), "demographic_id", top).withColumn("year", F.lit(int(year)))
    replace_period(rows.select(*YEARLY_DEMOGRAPHICS.columns), path, {"year": int(year)})
    return read_table(spark, path, YEARLY_DEMOGRAPHICS)


def load_temperature_months(spark: SparkSession, city_temps: DataFrame, dest: str, periods) -> DataFrame:
    """Load the given (year, month) periods of temperature_us, replacing
    those periods only; rows whose date does not parse belong to no period."""
    path = f"{dest}/{MONTHLY_TEMPERATURE.name}"
    rows = T.temperature_rows(city_temps)
    keys = sorted({int(y) * 100 + int(m) for y, m in periods})
    rows = rows.where((F.col("year") * 100 + F.col("month")).isin(keys))
    top = _stored_max(spark, path, MONTHLY_TEMPERATURE, "temperature_id")
    rows = with_unique_id_after(rows, "temperature_id", top).select(*MONTHLY_TEMPERATURE.columns)
    # centuries of monthly readings: many small periods, none large
    load_period(rows, path, ["year", "month"], many_small=True)
    clear_missing_periods(rows, path, [{"year": int(y), "month": int(m)} for y, m in periods])
    return read_table(spark, path, MONTHLY_TEMPERATURE)


def land_arrivals(spark: SparkSession, arrivals: DataFrame, dest: str) -> DataFrame:
    """Check the decoded schema, write usable rows as Parquet partitioned by
    year and month, quarantine the rest, and return the landed rows."""
    declared = T.ARRIVALS.struct
    got = {f.name: f.dataType.simpleString() for f in arrivals.schema.fields}
    wrong = [(f.name, f.dataType.simpleString(), got.get(f.name)) for f in declared.fields if got.get(f.name) != f.dataType.simpleString()]
    if wrong:
        raise ValueError(f"arrivals do not match the declared schema: {wrong}")
    write_partitioned(T.landed_rows(arrivals), f"{dest}/arrivals", LANDED.partition_by)
    write_overwrite(T.quarantined_rows(arrivals), f"{dest}/arrivals_quarantine")
    return read_table(spark, f"{dest}/arrivals", LANDED)
