"""Data model of the mining register: codes, keys, record schemas and published tables.

A process is identified by `(numero, ano)` and may span several states (`uf`, `estado`) and phases
(`fase`). It has a holder (`nome`), a substance (`subs`), a use type (`uso`), an area in
hectares (`area_ha`) and a last event (`ult_evento`), which cleaning splits into a code
(`cod_ult`), a description (`desc_ult`), a day (`dia`) and a month (`mes`).
"""

from orebook.operators.constraints import ColumnSpec, TableSpec

# The two-letter codes of Brazil's 26 states and its Federal District.
STATES = (
    "AC",
    "AL",
    "AM",
    "AP",
    "BA",
    "CE",
    "DF",
    "ES",
    "GO",
    "MA",
    "MG",
    "MS",
    "MT",
    "PA",
    "PB",
    "PE",
    "PI",
    "PR",
    "RJ",
    "RN",
    "RO",
    "RR",
    "RS",
    "SC",
    "SE",
    "SP",
    "TO",
)
# States in Brazil's Legal Amazon region.
LEGAL_AMAZON = ("AC", "AM", "AP", "MA", "MT", "PA", "RO", "RR", "TO")

# The source's sentinel for missing values (Portuguese for "data not registered").
PLACEHOLDER = "DADO NÃO CADASTRADO"

# UTC offset of the timestamps in directory listings.
LISTING_ZONE = "-03:00"

PROCESS_KEY = ("numero", "ano")
CLAIM_KEY = ("numero", "ano", "fase", "uf")
# A site publishes one archive per state, and each is downloaded and replaced in full.
ARCHIVE_KEY = ("site_id", "uf")
VERSION_KEY = ("site_id", "uf", "modified_at")

SOURCE_FIELDS = {
    "numero": "bigint",
    "ano": "bigint",
    "area_ha": "double",
    "fase": "string",
    "ult_evento": "string",
    "nome": "string",
    "subs": "string",
    "uso": "string",
}
# Fields present in only some files and dropped during cleaning: polygon label, inspection date,
# active flag, elevation in metres and a note.
OPTIONAL_FIELDS = {
    "poligono": "string",
    "vistoria": "date",
    "ativo": "boolean",
    "cota_m": "double",
    "nota": "string",
}
TEXT_FIELDS = ("fase", "ult_evento", "nome", "subs", "uso")
REQUIRED_FIELDS = ("numero", "ano", "nome", "fase", "uf")

CLEAN_FIELDS = {
    "numero": "string",
    "ano": "string",
    "uf": "string",
    "area_ha": "double",
    "fase": "string",
    "nome": "string",
    "subs": "string",
    "uso": "string",
    "cod_ult": "string",
    "desc_ult": "string",
    "dia": "string",
    "mes": "string",
}
# Columns aggregated per process by taking the first value across its records.
PROCESS_ATTRIBUTES = ("nome", "subs", "uso", "cod_ult", "desc_ult")

PROCESSOS = TableSpec(
    name="processos",
    columns=(
        ColumnSpec("numero", width=6, required=True, fixed=True),
        ColumnSpec("ano", width=4, required=True, fixed=True),
        ColumnSpec("nome", width=150, required=True),
        ColumnSpec("area_ha", default=0.0),
        ColumnSpec("subs", width=50),
        ColumnSpec("uso", width=50),
        ColumnSpec("cod_ult", width=4, fixed=True),
        ColumnSpec("desc_ult", width=100),
    ),
    primary_key=PROCESS_KEY,
)

# `mes` and `dia` are nullable because records with an unparseable last event are retained.
FASES = TableSpec(
    name="fases",
    columns=(
        ColumnSpec("numero", width=6, required=True, fixed=True),
        ColumnSpec("ano", width=4, required=True, fixed=True),
        ColumnSpec("mes", width=2, fixed=True),
        ColumnSpec("dia", width=2, fixed=True),
        ColumnSpec("fase", width=50, required=True),
        ColumnSpec("estado", width=2, required=True, fixed=True),
    ),
    primary_key=("numero", "ano", "fase", "estado"),
    parent=PROCESSOS,
)
