"""Table names, column lists and constants shared by the jobs."""

from __future__ import annotations

# The 17 hourly weather measures, in stored column order.
MEASURES = [
    "precipitacao", "pressao", "pressao_max", "pressao_min", "radiacao",
    "temp_bulbo_seco", "temp_orvalho", "temp_max_ant", "temp_min_ant",
    "orvalho_max_ant", "orvalho_min_ant", "umidade_max_ant", "umidade_min_ant",
    "umidade", "vento_dir", "vento_rajada", "vento_vel",
]

# Stored hourly table, after the surrogate id.
HOURLY_COLUMNS = (
    ["id", "data", "hora", "data_fundacao"] + MEASURES
    + ["estacao", "codigo", "latitude", "longitude", "altitude", "uf", "regiao"]
)

# How each measure rolls up from hour to day.
DAILY_SUMS = ["precipitacao", "radiacao"]
DAILY_MEANS = ["pressao", "temp_bulbo_seco", "temp_orvalho", "umidade", "vento_vel"]
DAILY_MAXIMA = ["pressao_max", "temp_max_ant", "orvalho_max_ant", "umidade_max_ant",
                "vento_rajada"]
DAILY_MINIMA = ["pressao_min", "temp_min_ant", "orvalho_min_ant", "umidade_min_ant"]
DAILY_FIRST = ["data_fundacao", "latitude", "longitude", "altitude"]

DAILY_COLUMNS = (
    ["data", "estacao", "codigo", "data_fundacao"]
    + [m for m in MEASURES]
    + ["latitude", "longitude", "altitude"]
)

# Failed-sensor marker in the station files.
SENTINEL = -9999.0

HARVEST_COLUMNS = ["id", "produto", "municipio", "nrAno", "nrMes", "producao",
                   "nrProdutividade"]

# Model feature order.
FEATURES = [
    "comercializacao", "custeio", "investimento", "valorTotal", "precipitacao",
    "pressao", "radiacao", "temp_bulbo_seco", "umidade", "vento_vel", "selic", "dolar",
]
WEATHER_FEATURES = ["precipitacao", "pressao", "radiacao", "temp_bulbo_seco", "umidade",
                    "vento_vel"]
ECONOMIC_FEATURES = ["selic", "dolar", "comercializacao", "custeio", "investimento",
                     "valorTotal"]
TARGETS = ["producao", "nrProdutividade"]

# Crops the network sweeps model by default.
DEFAULT_SWEEP_CROPS = ["Soja", "Mamona", "Pitaia", "Palmito"]

CREDIT_COLUMNS = ["data", "municipio", "cod_munic_ibge", "vl_custeio", "vl_investimento",
                  "vl_comercializacao", "vl_industrializacao", "area_custeio",
                  "area_investimento"]

# Provider credit column -> typed column.
CREDIT_AMOUNTS = {
    "VlCusteio": "vl_custeio",
    "VlInvestimento": "vl_investimento",
    "VlComercializacao": "vl_comercializacao",
    "VlIndustrializacao": "vl_industrializacao",
    "AreaCusteio": "area_custeio",
    "AreaInvestimento": "area_investimento",
}
