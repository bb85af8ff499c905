"""Declared schemas for all input tables.

Codes and tax IDs are strings even when they contain only digits. Portfolio dates are day/month/year
strings, as entered. ``linha`` is a row's position in its sheet: it is unique, never null, and
defines row order. ``registrado_em`` is when the row was entered.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BinaryType,
    DataType,
    DateType,
    DecimalType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
NUMBER = LongType()
AMOUNT = DecimalType(18, 2)
DAY = DateType()
INSTANT = TimestampType()

# Amounts paid by the funder, the companies, the research unit and a co-funder, respectively.
AMOUNT_COLUMNS = ("valor_fomento", "valor_empresa", "valor_unidade", "valor_parceiro")
DATE_TEXT_COLUMNS = ("data_contrato", "data_termino")
BOOKKEEPING_COLUMNS = ("linha", "registrado_em")

PROJECT_FIELDS = {
    "codigo_projeto": TEXT,
    "unidade": TEXT,
    **dict.fromkeys(DATE_TEXT_COLUMNS, TEXT),
    "titulo_publico": TEXT,
    "area_aplicacao": TEXT,
    "tecnologia_habilitadora": TEXT,
    "missoes": TEXT,
    **dict.fromkeys(AMOUNT_COLUMNS, AMOUNT),
}


def _table(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


# The seven manually maintained source sheets for the reports.
SHEET_SCHEMAS = {
    "portfolio": _table(linha=NUMBER, **PROJECT_FIELDS, registrado_em=INSTANT),
    "projetos_empresas": _table(
        linha=NUMBER, codigo_projeto=TEXT, cnpj=TEXT, registrado_em=INSTANT
    ),
    "informacoes_empresas": _table(
        linha=NUMBER,
        cnpj=TEXT,
        empresa=TEXT,
        municipio=TEXT,
        uf=TEXT,
        porte=TEXT,
        cnae_subclasse=TEXT,
    ),
    "info_unidades": _table(
        linha=NUMBER, unidade=TEXT, municipio=TEXT, uf=TEXT, tipo_instituicao=TEXT
    ),
    "pedidos_pi": _table(
        linha=NUMBER,
        codigo_projeto=TEXT,
        unidade=TEXT,
        data_pedido=DAY,
        registrado_em=INSTANT,
    ),
    "municipios": _table(
        linha=NUMBER, no_municipio=TEXT, sg_uf=TEXT, cod_municipio=TEXT, cod_uf=TEXT
    ),
    "cnae": _table(linha=NUMBER, subclasse2=TEXT, nome_subclasse=TEXT),
}

SCHEMAS = {
    **SHEET_SCHEMAS,
    # Full-row revisions of portfolio rows, with their edit and arrival timestamps.
    "portfolio_revisoes": _table(
        revisao_id=NUMBER, **PROJECT_FIELDS, revisado_em=INSTANT, recebido_em=INSTANT
    ),
    # File listing of the document library.
    "arquivos": _table(
        file_id=TEXT,
        folder_path=TEXT,
        file_name=TEXT,
        major_version=NUMBER,
        minor_version=NUMBER,
        file_size=NUMBER,
        time_created=TEXT,
        time_last_modified=TEXT,
    ),
    # Landing zone files, with their delivery ID and binary content.
    "planilhas": _table(
        planilha_id=NUMBER,
        remessa_id=NUMBER,
        folder_path=TEXT,
        file_name=TEXT,
        recebido_em=INSTANT,
        file_content=BinaryType(),
    ),
}

# Sheet schemas for reading from workbooks: no bookkeeping columns, and dates as DateType.
WORKBOOK_SCHEMAS = {
    name: _table(
        **{
            field.name: DAY if field.name in DATE_TEXT_COLUMNS else field.dataType
            for field in schema
            if field.name not in BOOKKEEPING_COLUMNS
        }
    )
    for name, schema in SHEET_SCHEMAS.items()
}
