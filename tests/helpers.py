"""Builders for small hand-written inputs."""

from __future__ import annotations

import json
from datetime import datetime

from stratus.sources.schemas import ANALYSIS, PAYLOADS

ANALYSIS_DEFAULTS = {
    "observation_id": 1,
    "observation_time": datetime(2024, 6, 1, 12, 0, 0),
    "city_id": 1,
    "city_name": "Alpha",
    "country": "IT",
    "latitude": 45.0,
    "longitude": 9.0,
    "weather_id": 800,
    "weather_condition": "Clear",
    "weather_description": "clear sky",
    "temperature": 20.0,
    "temp_feels_like": 19.0,
    "temp_min": 18.0,
    "temp_max": 22.0,
    "humidity": 50,
    "wind_speed": 3.0,
    "wind_deg": 90,
    "rain": 0.0,
    "clouds": 10.0,
}


def analysis_df(spark, rows: list[dict]):
    """Analysis rows from partial dicts; unspecified columns take defaults and
    observation ids count up."""
    full = []
    for i, r in enumerate(rows):
        row = dict(ANALYSIS_DEFAULTS, observation_id=i + 1)
        row.update(r)
        full.append(tuple(row[f.name] for f in ANALYSIS.fields))
    return spark.createDataFrame(full, ANALYSIS)


def reply(**overrides) -> dict:
    """A well-formed current-weather reply, made up for the tests; keys set
    to ``...`` are removed."""
    body = {
        "coord": {"lon": 9.0, "lat": 45.0},
        "weather": [{"id": 800, "main": "Clear", "description": "clear sky", "icon": "01d"}],
        "base": "stations",
        "main": {"temp": 293.15, "feels_like": 292.0, "temp_min": 291.15, "temp_max": 295.15, "pressure": 1012, "humidity": 40},
        "visibility": 10000,
        "wind": {"speed": 2.5, "deg": 180, "gust": 4.0},
        "rain": {"1h": 0.3},
        "clouds": {"all": 20},
        "dt": 1729520151,
        "sys": {"type": 2, "id": 77, "country": "IT", "sunrise": 1729490000, "sunset": 1729530000},
        "timezone": 7200,
        "id": 3173435,
        "name": "Milano",
        "cod": 200,
    }
    for k, v in overrides.items():
        if v is ...:
            body.pop(k, None)
        else:
            body[k] = v
    return body


def payloads_df(spark, rows: list[tuple]):
    """Landed replies from ``(ingest_seq, status, body)``; dict bodies are
    serialised, text bodies kept as given."""
    out = []
    for seq, status, body in rows:
        text = json.dumps(body) if isinstance(body, dict) else body
        out.append((seq, 1, datetime(2024, 12, 1, 10, 10, 0), status, text))
    return spark.createDataFrame(out, PAYLOADS)
