"""Small input tables sampled from a few edge-case values, so nulls, duplicates and conflicts often occur together.

All names and tax IDs are synthetic.
"""

from __future__ import annotations

from datetime import date, datetime, timezone
from random import Random

from quartermill.sources.schemas import AMOUNT_COLUMNS, WORKBOOK_SCHEMAS
from tests.workbook_files import make_workbook

CODES = [None, "", "p1 ", "É1", "😀", "ｚ", *[f"p{number}" for number in range(30)]]
UNITS = [None, "", "Polo: Um", "polo: um", "Núcleo Dois", "Centro Três", "Quatro"]
TAX_IDS = [
    *[
        None,
        "",
        "isento",
        "nan",
        "1111111000100",
        "01111111000100",
        " 01.111.111/0001-00",
        "123456789012345",
    ],
    *[
        f"0{company}.111.111/000{branch}-00"
        for company in range(1, 6)
        for branch in (1, 2)
    ],
]
NAMES = [
    None,
    "",
    "nan",
    "Alfa; Beta",
    "ÁLFA beta",
    "Gama S.A.",
    "gama sa",
    " ",
    "...",
    'Delta "D", Ltda\r\n',
]
OFFICIAL_PLACES = [
    None,
    "São Paulo",
    "SAO PAULO",
    "Rio de Janeiro",
    "Mogi Guaçu",
    "Tabocão",
    "Itu",
    "Ita",
    "D'Oeste",
]
TYPED_PLACES = [
    *OFFICIAL_PLACES,
    *[
        "são paulo",
        "Praia de Botafogo",
        "mogi-guaçu ",
        "Fortaleza do Tabocão",
        "d’Oeste",
        "Sao Palo",
        "It",
        "",
    ],
]
STATES = [None, "SP", "SP", "SP", "RJ", " sp"]
INDUSTRIES = [None, "", "1", "1011-2/01", "1011-2/02", "6201-5/01"]
DATES = [
    *[None, "", "31/02/2024", "05/01/24", "2024-01-05", "5/1/2024\n", " 5/1/2024"],
    *[
        "30/06/2024",
        "1/7/2024",
        "30/09/2024",
        "01/10/2024",
        "29/2/2020",
        "31/12/2014",
        "1/1/1899",
        "31/12/9999",
    ],
    *[
        "01/01/2015",
        "30/4/2019",
        "1/5/2019",
        "29/12/2024",
        "30/09/2023",
        "01/07/2023",
        "30/9/2022",
        "1/10/2022",
    ],
]
AMOUNTS = [
    None,
    "0",
    "-0.05",
    "-1234.5",
    "0.07",
    "100",
    "100",
    "1234567.89",
    "50",
    "9999999999999999.99",
]
TITLES = [
    None,
    "",
    "NA",
    "=1+1",
    'Estudo "piloto",\nfase 2',
    "Sensor óptico <_x0041_> & \x01",
    "Rede neural",
]
MISSIONS = [None, "", "M1", "M1; M2", " M1 ; M1; ; m1", "M2;M3", "; "]
DAYS = [
    None,
    *map(
        date.fromisoformat,
        [
            "2010-01-01",
            "2019-05-01",
            "2024-06-30",
            "2024-07-01",
            "2024-09-30",
            "2024-10-01",
        ],
    ),
]
INSTANTS = [
    datetime.fromisoformat(text).replace(tzinfo=timezone.utc)
    for text in [
        *[
            "2019-05-01T12:00",
            "2024-06-30T23:59:59.999999",
            "2024-07-01T00:00",
            "2024-10-01T00:00",
        ],
        *["2024-10-05T00:00", "2024-11-05T23:59:59", "2024-11-06T00:00"],
    ]
]
FOLDERS = ["a", "a/b", "a/b/c/d", "a//b", "/a", "a/", "A", "a b/ç"]
FILE_NAMES = [
    "x.xlsx",
    "y.xlsx",
    "y.xlsx",
    ".xlsx",
    ".x.xlsx",
    "x.XLSX",
    "portfolio",
    ' a,"b"\n.xlsx',
]
FILE_TIMES = [
    *[
        None,
        "",
        "2024-11-05",
        "2024-02-30T00:00:00Z",
        "2024-11-05T13:04:05.5Z",
        "2024-11-05T13:04:05-03:00",
    ],
    *[
        "2024-11-05T13:04:05Z",
        "2024-11-05T13:04:05Z",
        "2018-11-04T00:30:00Z",
        "1969-12-31T23:59:59Z",
    ]
    * 3,
]

PROJECT_VALUES = {
    "codigo_projeto": CODES,
    "unidade": UNITS,
    "data_contrato": DATES,
    "data_termino": DATES,
    "titulo_publico": TITLES,
    "area_aplicacao": [None, "Saúde"],
    "tecnologia_habilitadora": [None, "Robótica", "Fotônica"],
    "missoes": MISSIONS,
    **dict.fromkeys(AMOUNT_COLUMNS, AMOUNTS),
}


def messy_tables(seed: int) -> dict[str, list[dict]]:
    """Generate rows for every input table, in arbitrary order and with non-contiguous row numbers."""
    rng = Random(seed)

    def generate_rows(count: int, **column_values: list) -> list[dict]:
        choices = {"registrado_em": [None, *INSTANTS], **column_values}
        row_numbers = rng.sample(range(-50_000, 50_000), count)
        return [
            {
                "linha": row_number,
                **{name: rng.choice(values) for name, values in choices.items()},
            }
            for row_number in row_numbers
        ]

    revisions = generate_rows(
        90, **PROJECT_VALUES, revisado_em=[None, *INSTANTS], recebido_em=INSTANTS
    )
    revisions += [
        {**row, "revisado_em": rng.choice(INSTANTS)} for row in revisions[:30]
    ]
    revisions = [
        {**row, "revisao_id": revision_id} for revision_id, row in enumerate(revisions)
    ]
    sizes = [None, 0, 3_000_000_000]
    files = generate_rows(
        250,
        folder_path=FOLDERS,
        file_name=FILE_NAMES,
        file_size=sizes,
        time_last_modified=FILE_TIMES,
    )
    files = [{**row, "file_id": f"f{row['linha']}"} for row in files]
    tables = {
        "portfolio": generate_rows(75, **PROJECT_VALUES),
        "projetos_empresas": generate_rows(
            150, codigo_projeto=CODES + CODES[-1:] * 12, cnpj=TAX_IDS + TAX_IDS[-1:] * 8
        ),
        "informacoes_empresas": generate_rows(
            30,
            cnpj=TAX_IDS,
            empresa=NAMES,
            municipio=TYPED_PLACES,
            uf=STATES,
            porte=[None, "Micro", "Grande"],
            cnae_subclasse=INDUSTRIES,
        ),
        "info_unidades": generate_rows(
            11,
            unidade=UNITS,
            municipio=TYPED_PLACES,
            uf=STATES,
            tipo_instituicao=[None, "Privado", "PRIVADA", ""],
        ),
        "pedidos_pi": generate_rows(
            120, codigo_projeto=CODES + CODES[-1:] * 12, unidade=UNITS, data_pedido=DAYS
        ),
        "municipios": generate_rows(
            18,
            no_municipio=OFFICIAL_PLACES,
            sg_uf=STATES,
            cod_municipio=[None, "01", "02"],
            cod_uf=[None, "35", "3/3"],
        ),
        "cnae": generate_rows(
            6,
            subclasse2=INDUSTRIES,
            nome_subclasse=[None, "Carnes; couros", "Software"],
        ),
        "portfolio_revisoes": revisions + revisions[:20],
        "arquivos": files + files[:20],
    }
    return {**tables, "planilhas": _build_landing_rows(tables)}


def _build_landing_rows(tables: dict[str, list[dict]]) -> list[dict]:
    """Build landing rows for one workbook per sheet, one corrected workbook and several non-input files."""

    def get_cell_value(row: dict, column: str) -> object:
        return (
            float(row[column])
            if column in AMOUNT_COLUMNS and row[column]
            else row[column]
        )

    def serialize_sheet(name: str, rows: list[dict]) -> bytes:
        header = WORKBOOK_SCHEMAS[name].names
        return make_workbook(
            [
                header,
                *([get_cell_value(row, column) for column in header] for row in rows),
            ]
        )

    files = [
        *(
            ("origem", f"{name}.xlsx", serialize_sheet(name, tables[name]))
            for name in WORKBOOK_SCHEMAS
        ),
        (
            "apoio",
            "pedidos_pi.xlsx",
            serialize_sheet("pedidos_pi", tables["pedidos_pi"][:60]),
        ),
        ("origem/antigos", "portfolio.xlsx", b"PK"),
        ("origem", "_sem extensão %20+", b""),
        ("origem", "~$portfolio.xlsx", b"lock"),
    ]
    return [
        {"planilha_id": i, "remessa_id": 1, "recebido_em": INSTANTS[i % len(INSTANTS)]}
        | dict(zip(("folder_path", "file_name", "file_content"), file))
        for i, file in enumerate(files)
    ]
