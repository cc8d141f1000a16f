"""Access report grids flattened to rows: the system action catalogue, the profiles of each
user, and the company, department and site authorisation reports.

All are print-style grids ``(source_file, sheet, row_no, cells)``:

- Action catalogue: a ``Sistema`` marker row; the next row names the system; a ``Código``
  header; then one row per action with its code in cell 0 and its name in cell 2.
- User profiles: a ``Usuário`` block row with the user code in cell 2, a blank row, a
  ``Código | | Nome`` header, then one row per profile (code in cell 0, name in cell 2).
- Scope authorisations: a ``Usuário`` block row with the user code in cell 2; a
  ``Funções`` legend row; a ``<scope> | Funções`` header; a row giving the function id of
  each column; then one row per entity (``code<sep>name`` in cell 0) with ``Sim`` in the
  columns of the functions the user holds there.

Block context is carried with running windows over the rows of one file (see
``canteiro.operators.grids``), so a user block never reaches into another file and no task
holds more than one report file. Function names come from a literal map expression, which
keeps the lookup inside generated code instead of a join.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from canteiro.operators.grids import carry, cell_text, with_context
from canteiro.sources.tables import read_grid

SYSTEM_MARKER = "Sistema"
CODE_HEADER = "Código"
USER_MARKER = "Usuário"
# Cell-0 labels of the structural rows of the authorisation reports.
STRUCTURAL_LABELS = ["Obra", "Empresa", "Departamento", "Funções", "Usuário"]
# Report stamp printed at the foot of each file: dd/mm/yyyy, optionally with a time.
STAMP = r"^\d{2}/\d{2}/\d{4}"

# Scope reports: file-name prefix and the separator between entity code and name.
SCOPES = {
    "empresa": ("autorizacao_empresa_", " - "),
    "departamento": ("autorizacao_departamento_", "-"),
    "obra": ("autorizacao_obra_", "-"),
}

CATALOG_PREFIX = "permissoes_sistema_"
PROFILE_PREFIX = "perfil_usuario_"


def _file_window():
    return Window.partitionBy("source_file").orderBy("row_no")


def _is_stamp(c: Column) -> Column:
    return F.coalesce(c.rlike(STAMP), F.lit(False))


def flatten_action_catalog(grid: DataFrame) -> DataFrame:
    """One row per catalogue action: ``sistema, codigo, id_acao, acao, cod_acao_pesquisa``.

    The row after each ``Sistema`` marker names the system of every action below it, up
    to the next marker. Marker, header and system-name rows (which have no action name in
    cell 2) are dropped. ``cod_acao_pesquisa`` is the search label ``Nº <code>``.
    """
    c0 = cell_text(0)
    named = grid.withColumns({"_c0": c0, "_c2": cell_text(2)}).withColumn(
        "_names_system", F.coalesce(F.lag("_c0", 1).over(_file_window()) == SYSTEM_MARKER, F.lit(False))
    )
    rows = named.withColumn("sistema", carry(F.col("_names_system"), F.col("_c0"))).where(
        ~F.col("_names_system")
        & F.col("_c2").isNotNull()
        & ~F.coalesce(F.col("_c0").isin(SYSTEM_MARKER, CODE_HEADER), F.lit(False))
    )
    return rows.select(
        "source_file",
        "row_no",
        "sistema",
        F.col("_c0").alias("codigo"),
        F.col("_c0").try_cast("bigint").alias("id_acao"),
        F.col("_c2").alias("acao"),
        F.concat(F.lit("Nº "), F.col("_c0")).alias("cod_acao_pesquisa"),
    )


def _user_blocks(grid: DataFrame) -> DataFrame:
    """Adds ``_c0``, the block's user code (cell 2 of its ``Usuário`` row, before any '-'),
    the block's first row and the row's offset within the block. Rows before the first
    block have a null user."""
    marker = F.coalesce(cell_text(0) == USER_MARKER, F.lit(False))
    code = F.upper(F.trim(F.substring_index(cell_text(2), "-", 1)))
    blocks = {"codigo_usuario": (marker, code), "_block_start": (marker, F.col("row_no"))}
    df = with_context(grid, blocks).withColumn("_c0", cell_text(0))
    return df.withColumn("_offset", F.col("row_no") - F.col("_block_start"))


def flatten_user_profiles(grid: DataFrame) -> DataFrame:
    """One row per user block and profile: ``codigo_usuario, perfil_codigo, perfil_nome``.

    The profile name defaults to its code. Header, blank and report-stamp rows are dropped.
    """
    rows = _user_blocks(grid).where(
        F.col("_block_start").isNotNull()
        & (F.col("_offset") > 0)
        & F.col("_c0").isNotNull()
        & ~F.col("_c0").isin(CODE_HEADER, USER_MARKER)
        & ~_is_stamp(F.col("_c0"))
    )
    return rows.select(
        "source_file",
        "row_no",
        "codigo_usuario",
        F.upper(F.col("_c0")).alias("perfil_codigo"),
        F.coalesce(cell_text(2), F.col("_c0")).alias("perfil_nome"),
    )


def _function_names(functions: Mapping[int, str]) -> Column:
    pairs = []
    for k, v in sorted(functions.items()):
        pairs += [F.lit(int(k)), F.lit(v)]
    return F.create_map(*pairs)


def flatten_scope_permissions(grid: DataFrame, functions: Mapping[int, str], sep: str) -> DataFrame:
    """User x entity x function rows of one authorisation report family.

    Row 3 of each user block gives the function id of each column; ids outside
    ``functions`` are ignored. Every entity row yields one row per mapped column, with
    ``tem_acesso`` true when the cell reads ``sim`` (trimmed, case-blind). Entity cells are
    split at the first ``sep`` into code and name (the whole text is the name when there
    is no separator). Structural labels and report stamps are skipped.
    """
    names = _function_names(functions)
    blocks = _user_blocks(grid)
    # The id row is taken only from the row's own block, so a block without one yields nothing.
    header = {"_h": (F.col("_offset") == 3, F.struct(F.col("_block_start").alias("b"), F.col("cells").alias("ids")))}
    blocks = with_context(blocks, header).withColumn(
        "_ids", F.when(F.col("_h.b") == F.col("_block_start"), F.col("_h.ids"))
    )
    entities = blocks.where(
        F.col("_block_start").isNotNull()
        & (F.col("_offset") >= 4)
        & F.col("_c0").isNotNull()
        & ~F.col("_c0").isin(*STRUCTURAL_LABELS)
        & ~_is_stamp(F.col("_c0"))
    )
    has_sep = F.instr(F.col("_c0"), sep) > 0
    cols = entities.select(
        "source_file",
        "row_no",
        "codigo_usuario",
        F.when(has_sep, F.trim(F.substring_index(F.col("_c0"), sep, 1))).otherwise(F.col("_c0")).alias("entidade_codigo"),
        F.when(has_sep, F.trim(F.substr(F.col("_c0"), F.instr(F.col("_c0"), sep) + len(sep)))).otherwise(F.col("_c0")).alias("entidade_nome"),
        "cells",
        F.posexplode("_ids").alias("_pos", "_id"),
    )
    fid = F.regexp_extract(F.trim(F.col("_id")), r"^(\d+)(\.0+)?$", 1).try_cast("int")
    cols = cols.withColumn("funcao_id", fid).withColumn("funcao_nome", F.element_at(names, F.col("funcao_id")))
    return cols.where(F.col("funcao_nome").isNotNull()).select(
        "source_file",
        "row_no",
        "codigo_usuario",
        "entidade_codigo",
        "entidade_nome",
        "funcao_id",
        "funcao_nome",
        F.coalesce(F.lower(F.trim(F.get(F.col("cells"), F.col("_pos")))) == "sim", F.lit(False)).alias("tem_acesso"),
    )


def scope_permission_rows(grid: DataFrame, functions: Mapping[str, Mapping[int, str]]) -> DataFrame:
    """All authorisation report families of a grid, tagged by scope in ``escopo``.

    Each family is picked by its file-name prefix (a filter pushed to the scan) and
    flattened with its own entity separator. ``functions`` gives the function names by
    column id for each scope to read: ``empresa``, ``departamento`` or ``obra``.
    """
    parts = []
    for scope, names in functions.items():
        prefix, sep = SCOPES[scope]
        fam = grid.where(F.col("source_file").startswith(prefix))
        parts.append(flatten_scope_permissions(fam, names, sep).withColumn("escopo", F.lit(scope)))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("escopo", *[c for c in out.columns if c != "escopo"])


def action_catalog(spark: SparkSession, grid_dir: str) -> DataFrame:
    """The action catalogue of the grid table in ``grid_dir``."""
    return flatten_action_catalog(read_grid(spark, grid_dir, CATALOG_PREFIX))


def user_profiles(spark: SparkSession, grid_dir: str) -> DataFrame:
    """The user-profile rows of the grid table in ``grid_dir``."""
    return flatten_user_profiles(read_grid(spark, grid_dir, PROFILE_PREFIX))


def scope_permissions(spark: SparkSession, grid_dir: str, functions: Mapping[str, Mapping[int, str]]) -> DataFrame:
    """The company, department and site authorisation rows of the grid table in ``grid_dir``."""
    return scope_permission_rows(read_grid(spark, grid_dir), functions)
