"""Column names shared by the jobs.

Names keep the capitalisation of the public on-time file layout.
"""

# The flight-record store, one row per delivered record of a flight leg.
FLIGHT_COLUMNS = (
    "record_id", "FlightDate", "Year", "Month", "DayofMonth", "DayOfWeek",
    "DepTime", "CRSDepTime", "ArrTime", "CRSArrTime", "UniqueCarrier",
    "FlightNum", "TailNum", "ActualElapsedTime", "CRSElapsedTime", "AirTime",
    "ArrDelay", "DepDelay", "Origin", "Dest", "Distance", "TaxiIn", "TaxiOut",
    "Cancelled", "CancellationCode", "Diverted", "CarrierDelay", "WeatherDelay",
    "NASDelay", "SecurityDelay", "LateAircraftDelay", "loaded_at",
)

# Field order of a CSV export line (after the row number of spreadsheet-style exports).
EXPORT_FIELDS = (
    "Month", "DayOfWeek", "DepTime", "CRSDepTime", "CRSArrTime", "UniqueCarrier",
    "TailNum", "CRSElapsedTime", "ArrDelay", "DepDelay", "Origin", "Dest",
    "Distance", "TaxiOut",
)

# Text fields of an export line; every other field is an integer.
EXPORT_TEXT_FIELDS = ("UniqueCarrier", "TailNum", "Origin", "Dest")

# Code columns that must be plain ASCII for a record to survive cleaning.
CODE_COLUMNS = ("UniqueCarrier", "TailNum", "Origin", "Dest")

# Natural key of one scheduled flight leg.
LEG_KEY = ("FlightDate", "UniqueCarrier", "FlightNum", "Origin")

# Columns examined by the association tests.
CHI_SQUARE_COLUMNS = ("DayOfWeek", "Month", "CRSElapsedTime", "DepDelay", "TaxiOut", "Distance")
CHI_SQUARE_TARGET = "ArrDelay"
TAU_COLUMNS = ("DepTime", "CRSDepTime", "CRSArrTime", "CRSElapsedTime", "DepDelay", "ArrDelay", "Distance")

# Numeric columns in the store profile.
PROFILE_COLUMNS = ("Distance", "CRSElapsedTime", "TaxiOut", "DepDelay", "ArrDelay")

# Delay model: inputs that must be present, predictors in vector order, label.
MODEL_INPUTS = ("DayOfWeek", "Month", "Distance", "CRSElapsedTime", "TaxiOut", "DepDelay", "ArrDelay")
MODEL_PREDICTORS = (
    "DayOfWeek", "Month", "Distance", "CRSE_lapsedTime", "Taxi_Out",
    "DepartureDelay", "ArrivalDelay", "DepDelayT",
)
MODEL_LABEL = "ArrDelayT"
# ArrivalDelay is |ArrDelay| and so carries the label; forecasts should leave it out.
LEAK_FREE_PREDICTORS = tuple(c for c in MODEL_PREDICTORS if c != "ArrivalDelay")
