"""Schemas of the stored forecast tables."""

_SERIES_FIELDS = "sala_id bigint, medicamento_id bigint"
_PREDICTION_FIELDS = "previsao_saidas decimal(10,2), limite_inferior decimal(10,2), limite_superior decimal(10,2)"

FORECASTS_SCHEMA = f"""
    id bigint, {_SERIES_FIELDS}, semana_numero int, data_previsao date, {_PREDICTION_FIELDS},
    run_cutoff date, data_criacao timestamp_ntz"""

RECOMMENDATIONS_SCHEMA = f"""
    id bigint, {_SERIES_FIELDS}, data_calculo date,
    media_historica decimal(10,2), desvio_historico decimal(10,2), coeficiente_variacao decimal(10,2),
    total_previsto_12s decimal(10,2), media_prevista decimal(10,2), erro_medio decimal(10,2),
    nivel_previsibilidade string, estoque_adicional_percentual int, estoque_recomendado_4s decimal(10,2),
    recomendacao string, data_criacao timestamp_ntz"""

QUARANTINED_SERIES_SCHEMA = f"{_SERIES_FIELDS}, data_calculo date, reason string"

FORECAST_FACT_SCHEMA = f"""
    fact_key bigint, id bigint, sala_key bigint, medicamento_key bigint, {_SERIES_FIELDS},
    data_previsao date, data_calculo date, tempo_key bigint, {_PREDICTION_FIELDS},
    recomendacao string, createdtm timestamp_ntz, changedtm timestamp_ntz"""
