"""Explicit schemas of the input tables, so no job infers types from data."""

from pyspark.sql.types import (
    ArrayType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)


def _s(name, dtype):
    return StructField(name, dtype, True)


STORM_EVENTS = StructType([
    _s("event_id", LongType()),
    _s("shard_year", IntegerType()),
    _s("state_fips_code", StringType()),
    _s("state", StringType()),
    _s("cz_fips_code", StringType()),
    _s("cz_name", StringType()),
    _s("event_type", StringType()),
    _s("event_begin_time", TimestampNTZType()),
    _s("event_end_time", TimestampNTZType()),
    _s("damage_property", LongType()),
    _s("damage_crops", LongType()),
    _s("deaths_direct", LongType()),
    _s("deaths_indirect", LongType()),
    _s("injuries_direct", LongType()),
    _s("injuries_indirect", LongType()),
    _s("magnitude", DoubleType()),
    _s("tor_f_scale", StringType()),
    _s("event_narrative", StringType()),
])

_REPORT_HEAD = [_s("timestamp", TimestampType()), _s("time", StringType())]
_REPORT_TAIL = [
    _s("location", StringType()),
    _s("county", StringType()),
    _s("state", StringType()),
    _s("latitude", DoubleType()),
    _s("longitude", DoubleType()),
    _s("comments", StringType()),
    _s("report_point", StringType()),
]

HAIL_REPORTS = StructType(_REPORT_HEAD + [_s("size", LongType())] + _REPORT_TAIL)
TORNADO_REPORTS = StructType(_REPORT_HEAD + [_s("f_scale", StringType())] + _REPORT_TAIL)
WIND_REPORTS = StructType(_REPORT_HEAD + [_s("speed", LongType())] + _REPORT_TAIL)

MODEL_REPLIES = StructType([
    _s("reply_id", LongType()),
    _s("task", StringType()),
    _s("county_fips", StringType()),
    _s("county_name", StringType()),
    _s("state", StringType()),
    _s("model", StringType()),
    _s("requested_at", TimestampType()),
    _s("status", StringType()),
    _s("response", StringType()),
])

PROFILE_VECTORS = StructType([
    _s("vector_id", LongType()),
    _s("kind", StringType()),
    _s("county_fips", StringType()),
    _s("county_name", StringType()),
    _s("state", StringType()),
    _s("model", StringType()),
    _s("created_at", TimestampType()),
    _s("embedding", ArrayType(DoubleType())),
])

SEARCH_REQUESTS = StructType([
    _s("request_id", LongType()),
    _s("county_fips", StringType()),
    _s("county_name", StringType()),
    _s("state", StringType()),
    _s("requested_at", TimestampType()),
])

VECTORS = StructType([
    _s("vec_id", LongType()),
    _s("embedding", ArrayType(FloatType())),
    _s("label", IntegerType()),
])

DOCUMENTS = StructType([
    _s("doc_id", LongType()),
    _s("text", StringType()),
    _s("lang", StringType()),
    _s("source", StringType()),
    _s("n_chars", LongType()),
])
