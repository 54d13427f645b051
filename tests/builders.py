"""Small hand-built inputs for tests: flight rows and airport listings."""

import datetime

from tarmac import schemas as S

STAMP = datetime.datetime(2024, 1, 1, 0, 0, 0)


def flight(**kw):
    """A bronze row: every raw column NULL unless given, plus lineage."""
    row = {c: None for c in S.FLIGHT_COLUMNS}
    row.update({"Flights": 1.0, "CRSDepTime": 900, "CRSArrTime": 1100, "Diverted": 0.0, "Cancelled": 0.0})
    row.update(kw)
    row.setdefault(S.SOURCE_FILE, "landing/flights/year=2021/month=01/f1.parquet")
    row.setdefault(S.INGESTION_TIME, STAMP)
    return row


def bronze_frame(spark, rows):
    from pyspark.sql import types as T

    schema = T.StructType(
        S.FLIGHT_SCHEMA.fields
        + [T.StructField(S.SOURCE_FILE, T.StringType()), T.StructField(S.INGESTION_TIME, T.TimestampType())]
    )
    return spark.createDataFrame([tuple(r[c] for c in schema.fieldNames()) for r in rows], schema)


def airport(iata, lat="10.0", lon="20.0", tz="-5", name=None, **kw):
    return {
        "airport_id": kw.get("airport_id", abs(hash((iata, lat, lon))) % 10**9),
        "name": name or f"{iata} Airport",
        "city": kw.get("city", f"{iata} City"),
        "country": kw.get("country", "Country"),
        "iata": iata,
        "icao": None,
        "latitude": lat,
        "longitude": lon,
        "altitude": "100",
        "timezone": tz,
        "dst": "A",
        "tz_database": kw.get("tz_database", "Zone/A"),
        "type": "airport",
    }


def airports_frame(spark, rows):
    schema = S.AIRPORT_SCHEMA
    return spark.createDataFrame([tuple(r[c] for c in schema.fieldNames()) for r in rows], schema)


def golden_flights():
    """Twelve flights on 2021-01-04 covering every delay bucket and quality flag.

    Columns: airline, number, origin, dest, ArrDelay, Cancelled, code, causes.
    """
    spec = [
        ("C1", 1, "AAA", "BBB", -5.0, 0.0, None, None),
        ("C1", 2, "BBB", "AAA", 0.0, 0.0, None, None),
        ("C1", 3, "AAA", "BBB", 5.0, 0.0, None, None),
        ("C1", 4, "AAA", "BBB", 15.0, 0.0, None, None),
        ("C1", 5, "AAA", "CCC", 16.0, 0.0, None, (8.0, 8.0, 0.0, 0.0, 0.0)),
        ("C1", 6, "AAA", "CCC", 60.0, 0.0, None, (30.0, 30.0, 0.0, 0.0, 0.0)),
        ("C1", 7, "AAA", "BBB", None, 1.0, None, None),
        ("C1", 8, "AAA", "BBB", None, 0.0, None, None),
        ("C2", 1, "AAA", "ZZZ", 61.0, 0.0, "B", (0.0, 0.0, 55.0, 0.0, 0.0)),
        ("C3", 1, "CCC", "CCC", 3.0, 0.0, None, None),
        ("C4", 1, "BBB", "CCC", -1.0, None, None, None),
        ("C5", 1, "BBB", "CCC", 10.0, 0.0, None, (0.0, 0.0, 0.0, 0.0, 0.0)),
    ]
    rows = []
    for airline, num, o, d, arr, canc, code, causes in spec:
        causes = causes or (None,) * 5
        rows.append(
            flight(
                FlightDate="2021-01-04",
                Reporting_Airline=airline,
                IATA_CODE_Reporting_Airline=airline,
                Flight_Number_Reporting_Airline=num,
                Origin=o,
                OriginCityName=f"City {o}",
                OriginState=o[:2],
                Dest=d,
                DestCityName=f"City {d}",
                DestState=d[:2],
                ArrDelay=arr,
                DepDelay=arr,
                Cancelled=canc,
                CancellationCode=code,
                Distance=500.0,
                Tail_Number=f"N{num}{airline}",
                **dict(zip(["CarrierDelay", "WeatherDelay", "NASDelay", "SecurityDelay", "LateAircraftDelay"], causes)),
            )
        )
    return rows


def golden_airports():
    return [airport("AAA", "10", "10"), airport("BBB", "20", "20"), airport("CCC", "30", "30")]
