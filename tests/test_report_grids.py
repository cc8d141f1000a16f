"""Access, registry and rating report grids: small hand-built grids with odd rows."""

import datetime as dt
from decimal import Decimal

from canteiro.operators.grids import header_table
from canteiro.plans.access_grids import (
    flatten_action_catalog,
    flatten_scope_permissions,
    flatten_user_profiles,
    scope_permission_rows,
)
from canteiro.plans.registries import creditor_registry, pair_label_rows, supplier_ratings
from canteiro.plans.supply import unpivot_analysts

GRID = "source_file string, sheet string, row_no long, cells array<string>"


def grid(spark, files):
    rows = []
    for name, lines in files.items():
        rows += [(name, "S", i, cells) for i, cells in enumerate(lines)]
    return spark.createDataFrame(rows, GRID)


def test_action_catalog_carries_system_from_row_after_marker(spark):
    g = grid(
        spark,
        {
            "cat.xlsx": [
                ["7", "", "Orphan action before any system", ""],
                ["Sistema", "", "", ""],
                ["FINANCEIRO", "", "", ""],
                ["Código", "", "Ação", ""],
                ["9102", "", "Consultar títulos", ""],
                ["9103", "", None, ""],
                ["Sistema", None, None, None],
                ["SUPRIMENTOS", None, None, None],
                [" 11 ", "", " Incluir pedido ", ""],
            ],
            "other.xlsx": [["12", "", "No system in this file", ""]],
        },
    )
    got = {(r.source_file, r.sistema, r.id_acao, r.acao, r.cod_acao_pesquisa) for r in flatten_action_catalog(g).collect()}
    assert got == {
        ("cat.xlsx", None, 7, "Orphan action before any system", "Nº 7"),
        ("cat.xlsx", "FINANCEIRO", 9102, "Consultar títulos", "Nº 9102"),
        ("cat.xlsx", "SUPRIMENTOS", 11, "Incluir pedido", "Nº 11"),
        ("other.xlsx", None, 12, "No system in this file", "Nº 12"),
    }


def test_user_profiles_default_name_to_code_and_skip_headers(spark):
    g = grid(
        spark,
        {
            "perfil_usuario_00.xlsx": [
                ["Relatório de perfis"],
                ["Usuário", "", "jsilva - João"],
                [None, None, None],
                ["Código", "", "Nome"],
                ["fin01", "", "Financeiro completo"],
                ["ALM", "", ""],
                ["Usuário", "", "MARIA"],
                ["Código", "", "Nome"],
                ["16/06/2025 - 10:00:00"],
            ]
        },
    )
    got = {(r.codigo_usuario, r.perfil_codigo, r.perfil_nome) for r in flatten_user_profiles(g).collect()}
    assert got == {("JSILVA", "FIN01", "Financeiro completo"), ("JSILVA", "ALM", "ALM")}


def test_scope_permissions_map_columns_to_functions(spark):
    functions = {1: "Acesso", 2: "Manutenção", 3: "Exclusão"}
    g = grid(
        spark,
        {
            "autorizacao_obra_00.xlsx": [
                ["Usuário", "", "ANA"],
                ["Funções", "1 - Acesso; 2 - Manutenção"],
                ["Obra", "Funções"],
                [None, "1", "2.0", "9", "3"],
                ["101-RESIDENCIAL A-B", "Sim", " sim ", "Sim", None],
                ["Obra", "Funções"],
                ["  ", "Sim", "Sim", "Sim", "Sim"],
                ["102", "Não", None, None, "SIM"],
                ["Usuário", "", "BETO"],
                ["Funções", ""],
                ["Obra", "Funções"],
                ["16/06/2025 - 10:00:00"],
            ]
        },
    )
    got = {
        (r.codigo_usuario, r.entidade_codigo, r.entidade_nome, r.funcao_id, r.funcao_nome, r.tem_acesso)
        for r in flatten_scope_permissions(g, functions, "-").collect()
    }
    assert got == {
        ("ANA", "101", "RESIDENCIAL A-B", 1, "Acesso", True),
        ("ANA", "101", "RESIDENCIAL A-B", 2, "Manutenção", True),
        ("ANA", "101", "RESIDENCIAL A-B", 3, "Exclusão", False),
        ("ANA", "102", "102", 1, "Acesso", False),
        ("ANA", "102", "102", 2, "Manutenção", False),
        ("ANA", "102", "102", 3, "Exclusão", True),
    }


def test_scope_rows_pick_family_by_file_prefix(spark):
    block = [["Usuário", "", "ANA"], ["Funções", ""], ["Empresa", "Funções"], [None, "1"], ["1 - MIMI ENG - SP", "Sim"]]
    g = grid(spark, {"autorizacao_empresa_00.xlsx": block, "unrelated.xlsx": block})
    got = [(r.escopo, r.entidade_codigo, r.entidade_nome, r.funcao_id, r.tem_acesso) for r in scope_permission_rows(g, {"empresa": {1: "Acesso"}}).collect()]
    assert got == [("empresa", "1", "MIMI ENG - SP", 1, True)]


def test_pair_label_rows_pairs_nth_values_and_keeps_first_tax_id(spark):
    g = grid(
        spark,
        {
            "empresas_portal_p00.xlsx": [
                ["Empresas"],
                ["Empresa", "", " ALFA LTDA "],
                ["CNPJ", "", "11.111.111/0001-11"],
                [None],
                ["Empresa", "", "BETA SA"],
                ["Empresa", "", "alfa ltda"],
                ["CNPJ", "", "22.222.222/0001-22"],
                ["CNPJ", "", "11.111.111/0001-11"],
                ["Empresa", "", None],
                ["CNPJ", "", None],
            ]
        },
    )
    got = sorted((r.n, r.empresa, r.cnpj) for r in pair_label_rows(g).collect())
    assert got == [(1, "ALFA LTDA", "11.111.111/0001-11"), (2, "BETA SA", "22.222.222/0001-22")]


def test_header_table_aligns_files_by_header_name(spark):
    head = [["t"], [], [], [], ["Credor", "CNPJ/CPF", "Tipo de credor"]]
    swapped = [["t"], [], [], [], ["Tipo de credor", "Credor", "CNPJ/CPF"]]
    g = grid(
        spark,
        {
            "credores_00.xlsx": head + [["1 - ALFA - ME", "1", "Jurídica"], ["Total de credores: 1", None, None]],
            "credores_01.xlsx": swapped + [["Física", " JOSE ", "2"], ["", "3 - BETA", "  "]],
        },
    )
    rows = {(r.credor, r["cnpj/cpf"], r.tipo_de_credor) for r in header_table(g, 4, ["credor", "cnpj/cpf", "tipo_de_credor"]).collect()}
    assert rows == {("1 - ALFA - ME", "1", "Jurídica"), ("Total de credores: 1", None, None), ("JOSE", "2", "Física"), ("3 - BETA", None, None)}
    reg = {(r.credor_cod, r.credor_nome, r.cnpj_cpf, r.nome_arquivo) for r in creditor_registry(g).collect()}
    assert reg == {(1, "ALFA - ME", "1", "credores_00.xlsx"), (None, "JOSE", "2", "credores_01.xlsx")}


def test_supplier_ratings_take_period_from_file_name(spark):
    top = [["Avaliação"]] + [[""]] * 6 + [["Fornecedor", "Número de avaliações", "Avaliação no período"]]
    g = grid(
        spark,
        {
            "avaliacao_fornecedores_03_2025.xlsx": top + [["7 - ALFA LTDA", "3", "8,50"], ["Total", None, None]],
            "avaliacao_fornecedores_x.xlsx": top + [["SEM CODIGO", "1.200", "10"]],
        },
    )
    got = {
        (r.fornecedor_cod, r.fornecedor_nome, r.numero_de_avaliacoes, r.avaliacao_no_periodo, r.periodo_avaliacao)
        for r in supplier_ratings(g).collect()
    }
    assert got == {
        (7, "ALFA LTDA", 3, Decimal("8.50"), dt.date(2025, 3, 1)),
        (None, "SEM CODIGO", 1200, Decimal("10.00"), None),
    }


def test_unpivot_analysts_numbers_column_by_column(spark):
    groups = spark.createDataFrame(
        [(2, 1002, "B1", None, "B3"), (1, 1001, "A1", "A2", None), (3, 2001, None, None, None)],
        "id_grupo long, cod_grupo_de_insumo long, `Analista Norte` string, `Analista Centro` string, `Analista Sul` string",
    )
    cols = ["Analista Norte", "Analista Centro", "Analista Sul"]
    got = [tuple(r) for r in unpivot_analysts(groups, cols).orderBy("id_lead_time").collect()]
    data = {1: (1001, "A1", "A2", None), 2: (1002, "B1", None, "B3"), 3: (2001, None, None, None)}
    brute = []
    for t, c in enumerate(cols):
        for g in sorted(data):
            brute.append((len(brute) + 1, g, data[g][0], c, data[g][t + 1]))
    assert got == brute


def test_file_period_rules(spark):
    from canteiro.operators.grids import file_period

    g = grid(
        spark,
        {
            "2024_curva_abc_x.xlsx": [["t"]] * 7,
            "recebidas_501_05_2025.xlsx": [["t"]] * 6 + [["", "", "Período: 01/05/2025 a 31/05/2025"]],
            "sem_data.xlsx": [["t"]],
        },
    )
    got = {r.source_file: r.periodo for r in file_period(g, "file_year").collect()}
    assert got == {"2024_curva_abc_x.xlsx": "2024", "recebidas_501_05_2025.xlsx": "000000", "sem_data.xlsx": "000000"}
    got = {r.source_file: r.periodo for r in file_period(g, "file_month").collect()}
    assert got["recebidas_501_05_2025.xlsx"] == "202505" and got["sem_data.xlsx"] == "000000"
    got = {r.source_file: r.periodo for r in file_period(g, "cell").collect()}
    assert got == {"2024_curva_abc_x.xlsx": "000000", "recebidas_501_05_2025.xlsx": "202505", "sem_data.xlsx": "000000"}


def test_accounting_period_and_spine(spark):
    from canteiro.functions.dates import accounting_period, period_spine

    df = spark.createDataFrame([(dt.date(2025, 1, 15),), (dt.date(2024, 3, 1),)], "d date")
    got = sorted(tuple(r) for r in df.select(*[c.alias(n) for n, c in accounting_period("d").items()]).collect())
    assert got == [
        (dt.date(2024, 2, 1), dt.date(2024, 2, 29), "02/2024", "02.2024", "fev/24"),
        (dt.date(2024, 12, 1), dt.date(2024, 12, 31), "12/2024", "12.2024", "dez/24"),
    ]
    ents = spark.createDataFrame([(1,), (2,)], "cod long")
    months = period_spine(ents, "2024-11-20", "2025-02-03").collect()
    assert len(months) == 8 and {(r.inicio_periodo, r.fim_periodo) for r in months if r.cod == 1} == {
        (dt.date(2024, 11, 1), dt.date(2024, 11, 30)),
        (dt.date(2024, 12, 1), dt.date(2024, 12, 31)),
        (dt.date(2025, 1, 1), dt.date(2025, 1, 31)),
        (dt.date(2025, 2, 1), dt.date(2025, 2, 28)),
    }
    years = period_spine(ents, "2023-06-01", "2024-01-01", grain="year").where("cod = 1").collect()
    assert sorted((r.inicio_periodo, r.fim_periodo) for r in years) == [
        (dt.date(2023, 1, 1), dt.date(2023, 12, 31)),
        (dt.date(2024, 1, 1), dt.date(2024, 12, 31)),
    ]
