"""Column names for model inputs and forecasts."""

OUTFLOW = "saidas"
LAG_COLUMNS = ["lag_1", "lag_2", "lag_3", "lag_4"]
FEATURE_COLUMNS = [*LAG_COLUMNS, "dia_semana", "mes", "trimestre"]

FORECAST_STEP = "semana_numero"
FORECAST_DATE = "data_previsao"
PREDICTED = "previsao_saidas"
LOWER_BOUND = "limite_inferior"
UPPER_BOUND = "limite_superior"

CALCULATION_DATE = "data_calculo"
TIER = "nivel_previsibilidade"
SAFETY_MARGIN = "estoque_adicional_percentual"
