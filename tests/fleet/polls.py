"""Builders for small, synthetic poll records used in tests."""

import json
from datetime import datetime, timedelta

from tests.support import utc_datetime

NOON = utc_datetime(2026, 7, 10, 12)


def seconds_after_noon(seconds: float) -> datetime:
    return NOON + timedelta(seconds=seconds)


def make_vehicle(vehicle_id: object, offset_seconds: float, **fields) -> dict:
    return {
        "p": vehicle_id,
        "a": True,
        "ta": seconds_after_noon(offset_seconds).isoformat(),
        "py": -23.5,
        "px": -46.6,
        **fields,
    }


def make_bus_line(line_code: object, *vehicles: object, **fields) -> dict:
    return {
        "c": f"L{line_code}",
        "cl": line_code,
        "sl": 1,
        "qv": len(vehicles),
        "vs": list(vehicles),
        **fields,
    }


def make_poll(poll_id: int, *lines: object, **columns) -> dict:
    body = json.dumps({"hr": "09:00", "l": list(lines)})
    return {
        "coleta_id": poll_id,
        "ingestion_timestamp_utc": seconds_after_noon(300 * poll_id),
        "fonte": "feed",
        "corpo": body,
        **columns,
    }
