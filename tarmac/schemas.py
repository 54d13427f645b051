"""Schemas, column names and labels shared by every layer."""

from pyspark.sql import types as T

# The fixed 36-column carrier on-time record, in delivery order.
FLIGHT_SCHEMA = T.StructType(
    [
        T.StructField("FlightDate", T.StringType()),
        T.StructField("Reporting_Airline", T.StringType()),
        T.StructField("IATA_CODE_Reporting_Airline", T.StringType()),
        T.StructField("Tail_Number", T.StringType()),
        T.StructField("Flight_Number_Reporting_Airline", T.LongType()),
        T.StructField("Origin", T.StringType()),
        T.StructField("OriginCityName", T.StringType()),
        T.StructField("OriginState", T.StringType()),
        T.StructField("Dest", T.StringType()),
        T.StructField("DestCityName", T.StringType()),
        T.StructField("DestState", T.StringType()),
        T.StructField("CRSDepTime", T.LongType()),
        T.StructField("DepTime", T.DoubleType()),
        T.StructField("DepDelay", T.DoubleType()),
        T.StructField("DepDelayMinutes", T.DoubleType()),
        T.StructField("DepDel15", T.DoubleType()),
        T.StructField("DepartureDelayGroups", T.DoubleType()),
        T.StructField("CRSArrTime", T.LongType()),
        T.StructField("ArrTime", T.DoubleType()),
        T.StructField("ArrDelay", T.DoubleType()),
        T.StructField("ArrDelayMinutes", T.DoubleType()),
        T.StructField("ArrivalDelayGroups", T.DoubleType()),
        T.StructField("Cancelled", T.DoubleType()),
        T.StructField("CancellationCode", T.StringType()),
        T.StructField("Diverted", T.DoubleType()),
        T.StructField("CRSElapsedTime", T.DoubleType()),
        T.StructField("ActualElapsedTime", T.DoubleType()),
        T.StructField("AirTime", T.DoubleType()),
        T.StructField("Flights", T.DoubleType()),
        T.StructField("Distance", T.DoubleType()),
        T.StructField("DistanceGroup", T.LongType()),
        T.StructField("CarrierDelay", T.DoubleType()),
        T.StructField("WeatherDelay", T.DoubleType()),
        T.StructField("NASDelay", T.DoubleType()),
        T.StructField("SecurityDelay", T.DoubleType()),
        T.StructField("LateAircraftDelay", T.DoubleType()),
    ]
)
FLIGHT_COLUMNS = [f.name for f in FLIGHT_SCHEMA.fields]

# Lineage columns added at ingest.
SOURCE_FILE = "source_file"
INGESTION_TIME = "ingestion_time"
BRONZE_COLUMNS = FLIGHT_COLUMNS + [SOURCE_FILE, INGESTION_TIME]

# Lineage columns carried by landed delivery tables (one value per file).
LANDED_FILE = "delivery_file"
LANDED_AT = "delivered_at"

# Natural key of a flight, as stored in bronze and as renamed in silver.
RAW_KEY = ["flight_date", "Reporting_Airline", "Flight_Number_Reporting_Airline", "Origin", "Dest"]
SILVER_KEY = ["flight_date", "airline_code", "flight_number", "origin_code", "dest_code"]

# Which version of a flight stays, greatest first: the newest delivery; within one file that reports
# a flight twice, the worse outcome.
VERSION_ORDER = [INGESTION_TIME, SOURCE_FILE, "Cancelled", "Diverted", "DepDelay", "ArrDelay"]

# Raw column -> silver column for the 26 columns silver keeps, in input order.
SILVER_RENAMES = {
    "Reporting_Airline": "airline_code",
    "IATA_CODE_Reporting_Airline": "iata_code",
    "Tail_Number": "tail_number",
    "Flight_Number_Reporting_Airline": "flight_number",
    "Origin": "origin_code",
    "OriginCityName": "origin_city",
    "OriginState": "origin_state",
    "Dest": "dest_code",
    "DestCityName": "dest_city",
    "DestState": "dest_state",
    "DepDelay": "dep_delay",
    "DepDelayMinutes": "dep_delay_min",
    "ArrDelay": "arr_delay",
    "ArrDelayMinutes": "arr_delay_min",
    "CancellationCode": "cancellation_code",
    "CRSElapsedTime": "crs_elapsed_time",
    "ActualElapsedTime": "actual_elapsed_time",
    "AirTime": "air_time",
    "Flights": "flights",
    "Distance": "distance",
    "DistanceGroup": "distance_group",
    "CarrierDelay": "carrier_delay",
    "WeatherDelay": "weather_delay",
    "NASDelay": "nas_delay",
    "SecurityDelay": "security_delay",
    "LateAircraftDelay": "late_aircraft_delay",
}

CALENDAR_COLUMNS = ["flight_date", "flight_year", "flight_month", "flight_day_of_week", "year_month"]
MONTH_KEYS = ["year_month", "flight_year", "flight_month"]

# Delay-bucket labels, in the order the rules test them.
CANCELLED = "CANCELLED"
EARLY = "EARLY"
ON_TIME = "ON_TIME"
MINOR_DELAY = "MINOR_DELAY"
MAJOR_DELAY = "MAJOR_DELAY"
SEVERE_DELAY = "SEVERE_DELAY"
BUCKETS = [CANCELLED, EARLY, ON_TIME, MINOR_DELAY, MAJOR_DELAY, SEVERE_DELAY]

# Delay causes: (label, raw column, silver column, sum name), in tie-break order.
CAUSES = [
    ("CARRIER", "CarrierDelay", "carrier_delay", "carrier"),
    ("WEATHER", "WeatherDelay", "weather_delay", "weather"),
    ("NAS", "NASDelay", "nas_delay", "nas"),
    ("SECURITY", "SecurityDelay", "security_delay", "security"),
    ("LATE_AIRCRAFT", "LateAircraftDelay", "late_aircraft_delay", "late_aircraft"),
]

# The airport reference as delivered: every field a string except the id.
AIRPORT_SCHEMA = T.StructType(
    [
        T.StructField("airport_id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("iata", T.StringType()),
        T.StructField("icao", T.StringType()),
        T.StructField("latitude", T.StringType()),
        T.StructField("longitude", T.StringType()),
        T.StructField("altitude", T.StringType()),
        T.StructField("timezone", T.StringType()),
        T.StructField("dst", T.StringType()),
        T.StructField("tz_database", T.StringType()),
        T.StructField("type", T.StringType()),
    ]
)

# Attributes a flight takes from its airport, per role (origin_ or dest_).
AIRPORT_ATTRIBUTES = [
    ("name", "airport_name"),
    ("city", "airport_city"),
    ("country", "airport_country"),
    ("lat", "lat"),
    ("lon", "lon"),
    ("tz_offset", "tz_offset"),
    ("tz_database", "tz_database"),
]

SILVER_COLUMNS = (
    list(SILVER_RENAMES.values())
    + [SOURCE_FILE, INGESTION_TIME]
    + CALENDAR_COLUMNS
    + ["crs_dep_min", "crs_arr_min"]
    + ["is_cancelled", "is_diverted", "is_dep_del15", "is_arr_del15", "delay_bucket"]
    + ["dq_delay_cause_mismatch", "dq_cancel_code_mismatch"]
    + [f"origin_{a}" for _, a in AIRPORT_ATTRIBUTES]
    + [f"dest_{a}" for _, a in AIRPORT_ATTRIBUTES]
    + ["dq_unknown_origin_airport", "dq_unknown_dest_airport"]
)
