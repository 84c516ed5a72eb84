"""Raw input tables and their schemas."""

from pyspark.sql import DataFrame, SparkSession

from tallyworks.session import apply_runtime_defaults

ROOMS = "salas_estoque"
PRODUCTS = "medicamentos"
CUSTOMERS = "clientes"
LOTS = "lotes"
LEDGER = "estoque_movimentacao_semanal"
LIMITS = "limites_mensais_simples"
FLOWS = "fluxos_semanais"
POLLS = "coletas_posicao"
CASES = "processos"
REQUESTS = "pedidos_cadastro"
STATUS_LOG = "status_processos"
SEARCH_RESPONSES = "respostas_busca"

SCHEMAS = {
    ROOMS: """
        sala_id bigint, nome string, regiao string, cidade string, uf string,
        capacidade_m3 decimal(12,4), createdt timestamp_ntz""",
    PRODUCTS: """
        medicamento_id bigint, nome string, categoria string, fabricante string, principio_ativo string,
        preco_unitario decimal(10,2), validade_dias_padrao int, armazenamento_refrigerado boolean,
        createdt timestamp_ntz""",
    CUSTOMERS: """
        cliente_id bigint, nome string, tipo_cliente string, cidade string, uf string,
        sala_id_principal bigint, createdt timestamp_ntz""",
    LOTS: """
        lote_id bigint, sala_id bigint, medicamento_id bigint, data_fabricacao date, data_validade date,
        quantidade_inicial int""",
    LEDGER: """
        sala_id bigint, medicamento_id bigint, semana_referencia date, ano int, semana_numero int,
        saldo_inicial int, entradas int, saidas int, saldo_final int, ruptura_estoque boolean,
        lote_id bigint, valor_venda_unitario decimal(10,2)""",
    LIMITS: """
        sala_id bigint, medicamento_id bigint, mes_referencia date,
        limite_inferior decimal(10,2), limite_superior decimal(10,2)""",
    FLOWS: "sala_id bigint, medicamento_id bigint, semana_referencia date, entradas int, demanda int",
    POLLS: "coleta_id bigint, ingestion_timestamp_utc timestamp, fonte string, corpo string",
    CASES: """
        id bigint, cliente_id bigint, numero_processo string, tribunal_alias string,
        data_ajuizamento date, grau string, nivel_sigilo int, classe_nome string, classe_codigo bigint,
        formato_nome string, formato_codigo bigint, sistema_nome string, sistema_codigo bigint, tribunal string,
        orgao_julgador_nome string, orgao_julgador_codigo bigint, orgao_julgador_municipio_ibge bigint,
        assunto_1_nome string, assunto_1_codigo bigint, ultima_atualizacao timestamp_ntz""",
    REQUESTS: "pedido_id bigint, numero string, nome_cliente string",
    STATUS_LOG: "processo_id bigint, data_consulta timestamp_ntz, payload_bruto string",
    SEARCH_RESPONSES: "resposta_id bigint, tribunal_alias string, numero_processo string, http_status int, corpo string",
}


class RawTables:
    """Reads raw tables stored under a folder as ``<name>.parquet``, either a file or a folder of files.

    ``raw[LEDGER]`` is a lazy scan. Keyword arguments override individual tables, for example with a
    ledger read from a database.
    """

    def __init__(
        self, spark: SparkSession, folder: str, **overrides: DataFrame
    ) -> None:
        self.spark = apply_runtime_defaults(spark)
        self.folder = folder
        self._overrides = overrides

    def __getitem__(self, name: str) -> DataFrame:
        if name in self._overrides:
            return self._overrides[name]
        return self.spark.read.schema(SCHEMAS[name]).parquet(self.path(name))

    def replacing(self, **overrides: DataFrame) -> "RawTables":
        """Return a copy with the named tables overridden."""
        return RawTables(self.spark, self.folder, **(self._overrides | overrides))

    def path(self, name: str) -> str:
        """Return the path of a raw table."""
        return f"{self.folder}/{name}.parquet"
