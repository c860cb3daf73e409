"""The travel-arrivals warehouse and its reports.

Arrival records (one row per record, doubles and strings as decoded from the
monthly files) become three immigration tables; the SAS label program gives
country, port and state code tables; city temperatures and city
demographics give two more. Reports join them.

Join notes: the immigration tables join each other on ``cic_id`` (both sides
fact-sized, left to the planner); code tables come from one fixed label file
and are broadcast after a size check; temperature and demographics are
aggregated to the join key before they are joined, so a city with several
rows cannot multiply arrivals.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starline.functions.keys import with_unique_id
from starline.functions.sas import from_sas_date, nan_to_null
from starline.functions.text import to_type
from starline.operators.profile import profile_approx, profile_exact
from starline.operators.sinks import TableSpec
from starline.sources.labels import COUNTRY_FORMAT, MODE_FORMAT, PORT_FORMAT, STATE_FORMAT

# Arrival record columns as decoded, in file order.
ARRIVALS = TableSpec(
    "arrivals",
    "cicid double, i94yr double, i94mon double, i94cit double, i94res double, i94port string, "
    "arrdate double, i94mode double, i94addr string, depdate double, i94bir double, i94visa double, "
    "count double, dtadfile string, visapost string, occup string, entdepa string, entdepd string, "
    "entdepu string, matflag string, biryear double, dtaddto string, gender string, insnum string, "
    "airline string, admnum double, fltno string, visatype string",
)
ARRIVAL_NUMERIC = [f.name for f in ARRIVALS.struct.fields if f.dataType.simpleString() == "double"]

IMMIGRATION_INFO = TableSpec(
    "immigration_info",
    "cic_id double, year double, month double, city_code string, state_code string, arrive_date date, "
    "departure_date date, mode double, visa double, immigration_id bigint, country string",
    partition_by=("state_code",),
)
IMMIGRATION_PERSONAL = TableSpec(
    "immigration_personal",
    "cic_id double, citizen_country double, residence_country double, birth_year double, gender string, "
    "ins_num string, personal_id bigint",
)
IMMIGRATION_AIRLINE = TableSpec(
    "immigration_airline",
    "cic_id double, airline string, admin_num double, flight_number string, visa_type string, airline_id bigint",
)
COUNTRY_CODES = TableSpec("country_codes", "code string, country string", key=("code",))
PORT_CODES = TableSpec("port_codes", "code string, city string", key=("code",))
STATE_CODES = TableSpec("state_codes", "code string, state string", key=("code",))
TEMPERATURE = TableSpec(
    "temperature_us",
    "dt date, avg_temp double, avg_temp_uncertainty double, city string, country string, "
    "temperature_id bigint, year int, month int",
)
DEMOGRAPHICS = TableSpec(
    "demographics",
    "city string, state string, median_age double, avg_household_size double, male_population bigint, "
    "female_population bigint, num_veterans bigint, foreign_born bigint, race string, demographic_id bigint",
)
WAREHOUSE = (
    IMMIGRATION_INFO,
    IMMIGRATION_PERSONAL,
    IMMIGRATION_AIRLINE,
    COUNTRY_CODES,
    PORT_CODES,
    STATE_CODES,
    TEMPERATURE,
    DEMOGRAPHICS,
)

DEFAULT_COUNTRY = "United States"

# Header of the demographics file, in field order.
DEMOGRAPHIC_FIELDS = [
    "City",
    "State",
    "Median Age",
    "Male Population",
    "Female Population",
    "Total Population",
    "Number of Veterans",
    "Foreign-born",
    "Average Household Size",
    "State Code",
    "Race",
    "Count",
]


# ---------------------------------------------------------------- immigration


def info_source_columns(arrivals: DataFrame) -> DataFrame:
    return arrivals.select("cicid", "i94yr", "i94mon", "i94port", "i94addr", "arrdate", "depdate", "i94mode", "i94visa")


def immigration_info(arrivals: DataFrame) -> DataFrame:
    """Distinct arrival records with decoded dates, a surrogate id and the
    constant country. Distinct treats NaN as equal to NaN and unequal to null."""
    d = info_source_columns(arrivals).distinct()
    out = d.select(
        F.col("cicid").alias("cic_id"),
        F.col("i94yr").alias("year"),
        F.col("i94mon").alias("month"),
        F.col("i94port").alias("city_code"),
        F.col("i94addr").alias("state_code"),
        from_sas_date("arrdate").alias("arrive_date"),
        from_sas_date("depdate").alias("departure_date"),
        F.col("i94mode").alias("mode"),
        F.col("i94visa").alias("visa"),
    )
    return with_unique_id(out, "immigration_id").withColumn("country", F.lit(DEFAULT_COUNTRY))


def _period(monthly: bool) -> list[Column]:
    return [F.col("i94yr").alias("year"), F.col("i94mon").alias("month")] if monthly else []


def immigration_personal(arrivals: DataFrame, monthly: bool = False) -> DataFrame:
    """Distinct travellers; with ``monthly``, distinct within each month, with its year and month."""
    d = arrivals.select("cicid", "i94cit", "i94res", "biryear", "gender", "insnum", *_period(monthly)).distinct()
    out = d.select(
        F.col("cicid").alias("cic_id"),
        F.col("i94cit").alias("citizen_country"),
        F.col("i94res").alias("residence_country"),
        F.col("biryear").alias("birth_year"),
        "gender",
        F.col("insnum").alias("ins_num"),
        *d.columns[6:],
    )
    return with_unique_id(out, "personal_id")


def immigration_airline(arrivals: DataFrame, monthly: bool = False) -> DataFrame:
    """Distinct flight records; ``monthly`` as for travellers."""
    d = arrivals.select("cicid", "airline", "admnum", "fltno", "visatype", *_period(monthly)).distinct()
    out = d.select(
        F.col("cicid").alias("cic_id"),
        "airline",
        F.col("admnum").alias("admin_num"),
        F.col("fltno").alias("flight_number"),
        F.col("visatype").alias("visa_type"),
        *d.columns[5:],
    )
    return with_unique_id(out, "airline_id")


# ---------------------------------------------------------------- temperature


def parse_iso_date(c) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return F.when(c.rlike(r"^\d{4}-\d{2}-\d{2}$"), F.try_to_date(c, "yyyy-MM-dd"))


def temperature_rows(city_temps: DataFrame, country: str = DEFAULT_COUNTRY) -> DataFrame:
    """Distinct readings for one country with the parsed date, year and month
    (no id yet). Null readings are kept."""
    d = (
        city_temps.where(F.col("Country") == country)
        .select("dt", "AverageTemperature", "AverageTemperatureUncertainty", "City", "Country")
        .distinct()
    )
    parsed = parse_iso_date("dt")
    return d.select(
        parsed.alias("dt"),
        F.col("AverageTemperature").alias("avg_temp"),
        F.col("AverageTemperatureUncertainty").alias("avg_temp_uncertainty"),
        F.col("City").alias("city"),
        F.col("Country").alias("country"),
        F.year(parsed).alias("year"),
        F.month(parsed).alias("month"),
    )


def temperature_us(city_temps: DataFrame, country: str = DEFAULT_COUNTRY) -> DataFrame:
    return with_unique_id(temperature_rows(city_temps, country), "temperature_id").select(*TEMPERATURE.columns)


# ---------------------------------------------------------------- demographics


def demographic_records(city_demo: DataFrame) -> DataFrame:
    """Record lines (header excluded) split into the twelve header fields, as text."""
    f = F.split(F.regexp_replace("raw", r"\r$", ""), ";", -1)
    return city_demo.where(F.col("line_no") != 1).select(
        *[F.try_element_at(f, F.lit(i + 1)).alias(name) for i, name in enumerate(DEMOGRAPHIC_FIELDS)]
    )


def _measures(r: DataFrame, upper: bool) -> list[Column]:
    city = F.upper(F.col("City")) if upper else F.col("City")
    state = F.upper(F.col("State")) if upper else F.col("State")
    return [
        F.when(city != "", city).alias("city"),
        F.when(state != "", state).alias("state"),
    ]


def demographics(city_demo: DataFrame) -> DataFrame:
    r = demographic_records(city_demo)
    d = r.select(
        *_measures(r, upper=True),
        to_type("Median Age", "double").alias("median_age"),
        to_type("Average Household Size", "double").alias("avg_household_size"),
        to_type("Male Population", "bigint").alias("male_population"),
        to_type("Female Population", "bigint").alias("female_population"),
        to_type("Number of Veterans", "bigint").alias("num_veterans"),
        to_type("Foreign-born", "bigint").alias("foreign_born"),
        F.when(F.col("Race") != "", F.col("Race")).alias("race"),
    ).distinct()
    return with_unique_id(d, "demographic_id")


def demographics_population(city_demo: DataFrame) -> DataFrame:
    r = demographic_records(city_demo)
    return r.select(
        *_measures(r, upper=False),
        to_type("Male Population", "bigint").alias("male_pop"),
        to_type("Female Population", "bigint").alias("female_pop"),
        to_type("Number of Veterans", "bigint").alias("num_veterans"),
        to_type("Foreign-born", "bigint").alias("foreign_born"),
        F.when(F.col("Race") != "", F.col("Race")).alias("race"),
    )


def demographics_statistics(city_demo: DataFrame) -> DataFrame:
    r = demographic_records(city_demo)
    return r.select(
        *_measures(r, upper=False),
        to_type("Median Age", "double").alias("median_age"),
        to_type("Average Household Size", "double").alias("avg_household_size"),
    )


# ---------------------------------------------------------------- reports


def travellers(info: DataFrame, personal: DataFrame, country) -> DataFrame:
    """Info and personal rows joined on cic_id for one citizenship: every
    matching pair counts (records, not people)."""
    p = personal.where(F.col("citizen_country") == F.lit(float(country))).select("cic_id", "citizen_country")
    return info.join(p, "cic_id", "inner")


def visitors_by_year(info: DataFrame, personal: DataFrame, country, port: str) -> DataFrame:
    pairs = travellers(info.where(F.col("city_code") == port), personal, country)
    return pairs.groupBy("year").agg(F.count(F.lit(1)).alias("arrivals"))


def _ports(ports: DataFrame) -> DataFrame:
    return ports.select(F.col("code").alias("_port"), F.col("city").alias("_label"))


def with_port_label(info: DataFrame, ports: DataFrame) -> DataFrame:
    """Attach the port label; codes match after trailing blanks are removed,
    unknown ports drop out."""
    p = _ports(ports)
    return info.join(p, F.rtrim(info["city_code"]) == p["_port"], "inner").drop("_port")


def visitors_by_city(info: DataFrame, personal: DataFrame, ports: DataFrame, country) -> DataFrame:
    pairs = with_port_label(travellers(info, personal, country), ports)
    return pairs.groupBy(F.col("_label").alias("city")).agg(F.count(F.lit(1)).alias("arrivals"))


def top_k(counts: DataFrame, k: int, order: list[Column]) -> DataFrame:
    """The first k rows in ``order`` numbered rank 1..k. ``limit`` after a
    sort plans as a per-partition top-k merged at the end, so only k rows per
    task move; the final numbering sees at most k rows."""
    best = counts.orderBy(*order).limit(k)
    return best.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_airlines(airlines: DataFrame, k: int = 1) -> DataFrame:
    counts = airlines.where(F.col("airline").isNotNull()).groupBy("airline").agg(F.count(F.lit(1)).alias("trips"))
    return top_k(counts, k, [F.desc("trips"), F.asc("airline")]).select("rank", "airline", "trips")


def label_city(label: Column) -> Column:
    """City part of a port label: text before the last comma, trimmed; a
    label without a comma is taken whole."""
    return F.trim(F.when(label.contains(","), F.regexp_extract(label, r"^(.*),[^,]*$", 1)).otherwise(label))


def label_state(label: Column) -> Column:
    return F.when(label.contains(","), F.trim(F.regexp_extract(label, r",([^,]*)$", 1)))


def peak_month_temperature(info: DataFrame, ports: DataFrame, temperature: DataFrame, city: str | None = None) -> DataFrame:
    rows = with_port_label(info.select("city_code", "month"), ports).select(
        label_city(F.col("_label")).alias("city"), F.col("month").cast("int").alias("month")
    )
    if city is not None:
        rows = rows.where(F.col("city") == city)
    per_month = rows.groupBy("city", "month").agg(F.count(F.lit(1)).alias("n"))
    peak = per_month.groupBy("city").agg(
        F.max_by(F.struct("month", "n"), F.struct(F.col("n"), -F.col("month"))).alias("_p")
    ).select("city", F.col("_p.month").alias("busiest_month"), F.col("_p.n").alias("arrivals"))
    temps = temperature.groupBy(F.upper("city").alias("_t_city"), F.col("month").alias("_t_month")).agg(
        F.avg("avg_temp").alias("avg_temp")
    )
    joined = peak.join(
        temps, (peak["city"] == temps["_t_city"]) & (peak["busiest_month"] == temps["_t_month"]), "left"
    )
    return joined.select("city", "busiest_month", F.col("arrivals").cast("bigint"), "avg_temp")


def foreign_born_in_top_cities(
    info: DataFrame, ports: DataFrame, states: DataFrame, demographics_table: DataFrame, k: int = 5
) -> DataFrame:
    labelled = with_port_label(info.select("city_code"), ports).where(F.col("_label").contains(","))
    rows = labelled.select(label_city(F.col("_label")).alias("city"), label_state(F.col("_label")).alias("state_code"))
    counts = rows.groupBy("city", "state_code").agg(F.count(F.lit(1)).alias("arrivals"))
    top = top_k(counts, k, [F.desc("arrivals"), F.asc("city"), F.asc("state_code")])
    s = states.select(F.col("code").alias("_s_code"), F.upper("state").alias("_s_name"))
    born = demographics_table.groupBy(F.col("city").alias("_d_city"), F.col("state").alias("_d_state")).agg(
        F.max("foreign_born").alias("foreign_born")
    )
    with_state = top.join(s, top["state_code"] == s["_s_code"], "left")
    out = with_state.join(
        born, (with_state["city"] == born["_d_city"]) & (with_state["_s_name"] == born["_d_state"]), "left"
    )
    return out.select("rank", "city", "state_code", F.col("arrivals").cast("bigint"), "foreign_born")


def country_code_search(countries: DataFrame, text: str) -> DataFrame:
    return countries.where(F.col("country").contains(text)).select("code", "country")


# Which block of value labels explains the codes of each arrivals column.
CODE_FORMATS = {"i94cit": COUNTRY_FORMAT, "i94res": COUNTRY_FORMAT, "i94port": PORT_FORMAT, "i94addr": STATE_FORMAT, "i94mode": MODE_FORMAT}


def decimal_text(number: Column) -> Column:
    """A double as decimal text, without a fraction if it is whole."""
    places = F.rtrim(number.try_cast("decimal(38,15)").cast("string"), F.lit("0"))
    return F.coalesce(F.rtrim(places, F.lit(".")), number.cast("string"))


def unknown_codes(arrivals: DataFrame, labels: DataFrame) -> DataFrame:
    """Codes in the arrivals that the value labels don't explain, with the number of records that have them.

    Numbers are known by their value, texts as written but for trailing blanks.
    """
    numeric = [name for name in CODE_FORMATS if name in ARRIVAL_NUMERIC]
    codes = {name: F.when(~F.isnan(name), F.col(name)).cast("string") if name in numeric else F.rtrim(name) for name in CODE_FORMATS}
    listed = F.array(*(F.struct(F.lit(name).alias("column_name"), code.alias("code")) for name, code in codes.items()))
    counts = arrivals.select(F.inline(listed)).where(F.col("code").isNotNull()).groupBy("column_name", "code").agg(F.count(F.lit(1)).alias("records"))
    is_number = F.col("column_name").isin(numeric)
    counts = counts.withColumn("code", F.when(is_number, decimal_text(F.col("code").try_cast("double"))).otherwise(F.col("code")))
    columns = F.array(*(F.struct(F.lit(name).alias("column_name"), F.lit(block).alias("_format")) for name, block in CODE_FORMATS.items()))
    known = labels.select("format", F.col("code").alias("_code"), F.inline(columns)).where(F.col("format") == F.col("_format"))
    known = known.select("column_name", F.when(is_number, decimal_text(F.col("_code").try_cast("double"))).otherwise(F.col("_code")).alias("code"))
    return counts.join(known, ["column_name", "code"], "left_anti").groupBy("column_name", "code").agg(F.sum("records").alias("records"))


def arrivals_profile(arrivals: DataFrame) -> DataFrame:
    return profile_exact(arrivals, ARRIVAL_NUMERIC)


def arrivals_profile_approx(arrivals: DataFrame) -> DataFrame:
    return profile_approx(arrivals, ARRIVAL_NUMERIC)


# ---------------------------------------------------------------- landing


def landing_valid() -> Column:
    def ok(c):
        return F.col(c).isNotNull() & ~F.isnan(F.col(c))

    mon = F.col("i94mon")
    return F.coalesce(
        ok("cicid") & ok("i94yr") & ok("i94mon") & ok("arrdate") & (mon == F.floor(mon)) & (mon >= 1) & (mon <= 12),
        F.lit(False),
    )


def landed_rows(arrivals: DataFrame) -> DataFrame:
    return arrivals.where(landing_valid()).select(
        *ARRIVALS.columns,
        nan_to_null("i94yr").cast("int").alias("year"),
        F.col("i94mon").cast("int").alias("month"),
    )


def quarantined_rows(arrivals: DataFrame) -> DataFrame:
    return arrivals.where(~landing_valid()).select(*ARRIVALS.columns)
