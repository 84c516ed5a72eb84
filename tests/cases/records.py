"""Factories for case test records. All numbers and names are synthetic."""

import json
from datetime import datetime


def make_case_number(serial: int, court: str = "826") -> str:
    return f"{serial:07d}002026{court}0001"


def case(key: int, **columns) -> dict:
    return {
        "id": key,
        "cliente_id": 1,
        "numero_processo": make_case_number(key),
        "tribunal_alias": "tjsp",
        **columns,
    }


def june_datetime(day: int, *time_parts: int) -> datetime:
    return datetime(2026, 6, day, *time_parts)


def status(key: int, fetched_at: datetime, payload: dict | str | None) -> dict:
    raw_payload = json.dumps(payload) if isinstance(payload, dict) else payload
    return {
        "processo_id": key,
        "data_consulta": fetched_at,
        "payload_bruto": raw_payload,
    }


def make_request(key: int, raw_number: str | None, customer_name: str | None) -> dict:
    return {"pedido_id": key, "numero": raw_number, "nome_cliente": customer_name}
