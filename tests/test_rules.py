"""Test the data quality rules at their boundary values."""

from tests.feeds import INF, NAN, create_messages_df, make_message
from vesselflow.functions import rules

CASES = [
    ({}, ""),
    ({"mmsi": "000000001", "heading": 511.0, "length_m": -1.0}, ""),
    ({"lat": 90.0, "lon": -180.0, "sog": 60.0, "cog": 0.0}, ""),
    ({"lat": 0.0, "lon": 180.0, "sog": 0.0, "cog": 359.99}, ""),
    *(
        ({"mmsi": mmsi}, "mmsi_invalido")
        for mmsi in (
            None,
            "",
            "000000000",
            "12345678",
            "1234567890",
            " 12345678",
            "123456789\n",
            "１" * 9,
        )
    ),
    ({"event_time": None}, "sin_timestamp"),
    *(({"lat": lat}, "latitud_invalida") for lat in (None, NAN, INF, 90.0001, -91.0)),
    *(({"lon": lon}, "longitud_invalida") for lon in (None, NAN, -INF, 181.0)),
    ({"lat": 0.0, "lon": -0.0}, "posicion_cero"),
    ({"lat": 0.0, "lon": None}, "longitud_invalida"),
    *(({"sog": sog}, "sog_invalido") for sog in (None, NAN, -0.1, 60.1, 102.3)),
    *(({"cog": cog}, "cog_invalido") for cog in (None, NAN, -0.1, 360.0)),
    (
        {
            "mmsi": None,
            "event_time": None,
            "lat": 0.0,
            "lon": 0.0,
            "sog": NAN,
            "cog": 360.0,
        },
        "mmsi_invalido,sin_timestamp,posicion_cero,sog_invalido,cog_invalido",
    ),
]


def test_failed_rules_are_listed_in_order_and_any_failure_rejects_the_row(spark):
    messages_df = create_messages_df(
        spark, [make_message(**fields) for fields, _ in CASES]
    )
    actual = messages_df.select(rules.reasons(), rules.is_rejected()).collect()
    assert actual == [(reasons, bool(reasons)) for _, reasons in CASES]
