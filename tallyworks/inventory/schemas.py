"""Schemas of the persisted stock tables. Fact tables store natural keys alongside the surrogate keys."""

DIM_ROOM_SCHEMA = """
    sala_key bigint, sala_id bigint, nome string, regiao string, cidade string, uf string,
    capacidade_m3 decimal(12,4), createdtm timestamp_ntz, changedtm timestamp_ntz"""

DIM_PRODUCT_SCHEMA = """
    medicamento_key bigint, medicamento_id bigint, nome string, categoria string, fabricante string,
    principio_ativo string, preco_unitario decimal(10,2), validade_dias_padrao int,
    armazenamento_refrigerado boolean, createdtm timestamp_ntz, changedtm timestamp_ntz"""

DIM_CUSTOMER_SCHEMA = """
    cliente_key bigint, cliente_id bigint, nome string, tipo_cliente string, cidade string, uf string,
    sala_id_principal bigint, createdtm timestamp_ntz, changedtm timestamp_ntz"""

DIM_LOT = """
    lote_key bigint, lote_id bigint, data_fabricacao date, data_validade date, quantidade_inicial int,
    createdt timestamp_ntz, changedtm timestamp_ntz"""

DIM_TIME = """
    tempo_key bigint, semana_referencia date, ano smallint, trimestre smallint, mes smallint, mes_nome string,
    semana_numero smallint, dia_inicio_semana date, dia_fim_semana date,
    createdt timestamp_ntz, changedtm timestamp_ntz"""

_GRAIN_COLUMNS = (
    "sala_id bigint, medicamento_id bigint, lote_id bigint, semana_referencia date"
)
_DIMENSION_KEYS = "sala_key bigint, medicamento_key bigint, lote_key bigint"
_AUDIT_COLUMNS = "createdtm timestamp_ntz, changedtm timestamp_ntz"

# Sums of reported flows can overflow 32 bits, so quantities use a wider type than in the raw ledger.
_QUANTITIES = "saldo_inicial bigint, entradas bigint, saidas bigint, saldo_final bigint"

WEEKLY_FACT = f"""
    fact_key bigint, {_DIMENSION_KEYS}, {_GRAIN_COLUMNS}, {_QUANTITIES}, ruptura_estoque boolean,
    valor_venda_unitario decimal(10,2), limite_inferior decimal(10,2), limite_superior decimal(10,2), {_AUDIT_COLUMNS}"""

CURRENT_FACT = f"""
    fact_key bigint, {_DIMENSION_KEYS}, {_GRAIN_COLUMNS}, {_QUANTITIES}, limite_inferior decimal(10,2), {_AUDIT_COLUMNS}"""

ALERT_FACT = f"""
    alerta_key bigint, {_DIMENSION_KEYS}, {_GRAIN_COLUMNS},
    saldo_atual bigint, limite_inferior decimal(10,2), dias_cobertura decimal(10,1), data_validade date,
    dias_para_vencer int, nivel_alerta string, motivo_alerta string, {_AUDIT_COLUMNS}"""

FACT_KEYS = f"{_GRAIN_COLUMNS}, fact_key bigint, load_number int"

DERIVED_LIMITS = """
    sala_id bigint, medicamento_id bigint, mes_referencia date, estoque_adicional_percentual int,
    limite_inferior decimal(10,2), limite_superior decimal(10,2)"""

EXTENDED_LEDGER = f"""
    sala_id bigint, medicamento_id bigint, semana_referencia date, ano int, semana_numero int,
    {_QUANTITIES}, ruptura_estoque boolean, lote_id bigint, valor_venda_unitario decimal(10,2)"""

SERIES_STATE = "sala_id bigint, medicamento_id bigint, first_week date, last_week date, saldo_final int"

STALLED_SERIES = "sala_id bigint, medicamento_id bigint, last_week date"
