"""Receivables and the partner revenue share.

Receipt reports come one file per cost centre and month ('recebidas_<centre>_<yyyymm>_'),
in one of two column layouts set by the centre (standard, or with embedded interest).
Open-receivable reports ('a_receber_<centre>_') list what customers still owe. Centre
rules give each centre its layout, whether it is active, the partner's share and whether
its statements keep full history.

The share is rounded to cents at each grain it is reported at (per receipt, per day and
customer and bill, and summed from the daily figures), rounding half to even.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from canteiro.functions.dates import month_label
from canteiro.functions.numbers import br_decimal, mixed_decimal
from canteiro.functions.text import fold, name_key, upper_clean
from canteiro.operators.grids import cell, cell_text, STAMP_CELL
from canteiro.operators.ordering import dense_ids
from canteiro.sources.tables import read_grid, read_table

DEFAULT_AS_OF = dt.date(2025, 6, 16)
RECEIPTS = "recebidas_"
OPEN_ITEMS = "a_receber_"
STANDARD = "padrão"  # tipo_coluna of the standard layout, compared case-blind
INTEREST = "juros embutidos"
FILE_PATTERN = r"^recebidas_(\d+)_(\d{6})_"

# Cell positions of the two receipt layouts.
STANDARD_CELLS = {"dt_baixa": 0, "cliente": 1, "titulo": 7, "parcela": 8, "vl_baixa": 14, "liquido": 19}
INTEREST_CELLS = {"dt_baixa": 0, "cliente": 1, "titulo": 7, "parcela": 8, "amortizacao": 15, "juros": 16, "liquido": 23}


def read_centres(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "centre_rules")


def closed_month(as_of) -> tuple[dt.date, dt.date]:
    """First and last day of the month before ``as_of``."""
    first_this = as_of.replace(day=1)
    last_prev = first_this - dt.timedelta(days=1)
    return last_prev.replace(day=1), last_prev


def is_footer(c) -> F.Column:
    """Blank, 'Total...', the 'Dt. baixa' header or a 'dd/mm/yyyy - hh:mm:ss' stamp."""
    t = F.regexp_replace(c, r"(?U)^\s+|\s+$", "")
    return F.coalesce(
        (t == "") | t.startswith("Total") | (t == "Dt. baixa") | t.rlike(STAMP_CELL), F.lit(True)
    )


def receipt_detail_rows(grid: DataFrame) -> DataFrame:
    """Rows of receipt files from row 9 on that are real detail lines."""
    return grid.where((F.col("row_no") >= 9) & ~is_footer(cell(0)))


def with_centre(rows: DataFrame, centres: DataFrame) -> DataFrame:
    """Attach the centre's rules, by the centre code in the file name.

    Centre rules are a fixed configuration table (one row per cost centre), so it is
    broadcast.
    """
    keyed = rows.withColumn(
        "cod_centro_custo", F.regexp_extract("source_file", FILE_PATTERN, 1).try_cast("bigint")
    )
    rules = centres.select(
        F.col("cod_centro_custo").cast("bigint").alias("_cc"),
        fold("tipo_coluna").alias("tipo_coluna"),
        upper_clean("ativo").alias("ativo"),
        upper_clean("com_centro").alias("com_centro"),
        upper_clean("historico_completo").alias("historico_completo"),
        F.col("pct_repasse").cast("decimal(12,8)").alias("pct_repasse"),
    )
    return keyed.join(rules, keyed.cod_centro_custo == rules._cc, "left").drop("_cc")


def receipts(grid: DataFrame, centres: DataFrame, active_only: bool = True) -> DataFrame:
    """Typed receipt lines of both layouts with their centre, layout and share base."""
    rows = with_centre(grid.where(F.col("source_file").startswith(RECEIPTS)), centres)
    first_row = F.when(F.col("com_centro") == "S", 10).otherwise(9)
    rows = rows.where((F.col("row_no") >= first_row) & ~is_footer(cell(0)))
    if active_only:
        rows = rows.where(F.col("ativo") == "S")
    interest = F.coalesce(F.col("tipo_coluna") == INTEREST, F.lit(False))
    standard = ~interest

    def pick(name):
        s, i = STANDARD_CELLS.get(name), INTEREST_CELLS.get(name)
        if s is not None and i is not None and s == i:
            return cell(s)
        return F.when(standard, cell(s) if s is not None else F.lit(None)).otherwise(
            cell(i) if i is not None else F.lit(None)
        )

    money = {n: mixed_decimal(pick(n)) for n in ("liquido",)}
    out = rows.select(
        "cod_centro_custo",
        "source_file",
        "row_no",
        F.when(standard, F.lit("Padrão")).otherwise(F.lit("juros embutidos")).alias("layout"),
        "tipo_coluna",
        "pct_repasse",
        "historico_completo",
        F.try_to_date(cell_text(0), "dd/MM/yyyy").alias("dt_baixa"),
        upper_clean(cell(1)).alias("cliente"),
        cell_text(7).try_cast("bigint").alias("titulo"),
        cell_text(8).try_cast("int").alias("parcela"),
        F.when(standard, mixed_decimal(cell(14))).alias("vl_baixa"),
        F.when(interest, mixed_decimal(cell(15))).alias("amortizacao"),
        F.when(interest, mixed_decimal(cell(16))).alias("juros"),
        money["liquido"].alias("liquido"),
    )
    base = F.when(F.col("tipo_coluna") == STANDARD, F.col("vl_baixa")).otherwise(F.col("liquido"))
    return out.withColumn("base", base.cast("decimal(18,2)")).withColumn(
        "repasse", F.bround(F.col("base") * F.col("pct_repasse"), 2).cast("decimal(18,2)")
    )


def receipts_of(spark: SparkSession, base_dir: str, active_only: bool = True) -> DataFrame:
    return receipts(read_grid(spark, base_dir, RECEIPTS), read_centres(spark, base_dir), active_only)


# ------------------------------------------------------------------ grid-level reports


def strip_report_footers(spark: SparkSession, base_dir: str) -> DataFrame:
    return receipt_detail_rows(read_grid(spark, base_dir, RECEIPTS)).select("source_file", "row_no")


def clean_receipt_numbers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Net amount of each receipt detail row, read in whichever number style it uses."""
    rows = with_centre(receipt_detail_rows(read_grid(spark, base_dir, RECEIPTS)), read_centres(spark, base_dir))
    net = F.when(F.coalesce(F.col("tipo_coluna") == INTEREST, F.lit(False)), cell(23)).otherwise(cell(19))
    return rows.select("source_file", "row_no", mixed_decimal(net).alias("liquido"))


def receipts_mart(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Interest-layout receipts of active centres, numbered per centre for printing."""
    df = receipts_of(spark, base_dir).where(F.col("tipo_coluna") == INTEREST)
    df = df.withColumns(
        {
            "_c0": F.col("cliente").isNull(),
            "_d0": F.col("dt_baixa").isNull(),
        }
    )
    numbered = dense_ids(
        df,
        ["_c0", "cliente", "_d0", "dt_baixa", "source_file", "row_no"],
        "line_no",
        bucket=[F.col("_c0"), F.col("cliente"), F.col("_d0"), F.trunc("dt_baixa", "month")],
        within=["cod_centro_custo"],
    )
    out = numbered.select(
        "cod_centro_custo", "source_file", "row_no", "dt_baixa", "cliente", "titulo", "parcela",
        "amortizacao", "juros", "liquido", "line_no",
    )
    if out_dir:
        from canteiro.sources.sinks import write_tables

        write_tables({"fato_contas_recebidas_painel": out}, out_dir)
    return out


def consolidate_receipt_ledgers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Receipts of both layouts in one table; columns of the other layout are null."""
    return receipts_of(spark, base_dir).select(
        "cod_centro_custo", "source_file", "row_no", "layout", "vl_baixa", "amortizacao", "juros", "liquido"
    )


# ------------------------------------------------------------------ partner share


def daily_share(receipt_rows: DataFrame) -> DataFrame:
    """Per centre, settlement date, customer and bill: net received and the share of the
    summed base, rounded once per group."""
    return receipt_rows.groupBy("cod_centro_custo", "dt_baixa", "cliente", "titulo").agg(
        F.sum("liquido").cast("decimal(18,2)").alias("liquido"),
        F.bround(F.sum("base").cast("decimal(18,2)") * F.max("pct_repasse"), 2).cast("decimal(18,2)").alias("repasse"),
        F.max("pct_repasse").alias("pct_repasse"),
    )


def mark_new_customers(rows: DataFrame, fresh: DataFrame) -> DataFrame:
    """Adds ``novo_cliente``: 'S' where (centre, customer) is in ``fresh``, else 'N'.

    ``fresh`` has ``cod_centro_custo, cliente`` with names already keyed by ``name_key``;
    the rows' names are keyed the same way. ``fresh`` is one row per new customer.
    """
    f = fresh.select(F.col("cod_centro_custo").alias("_cc"), F.col("cliente").alias("_c")).distinct().withColumn(
        "_new", F.lit(True)
    )
    keyed = rows.withColumn("_k", name_key("cliente"))
    out = keyed.join(f, (keyed.cod_centro_custo == F.col("_cc")) & (keyed._k == F.col("_c")), "left")
    return out.withColumn("novo_cliente", F.when(F.col("_new"), F.lit("S")).otherwise(F.lit("N"))).drop(
        "_cc", "_c", "_new", "_k"
    )


def _customer_keys(df: DataFrame) -> list[str]:
    return ["cod_centro_custo", "cliente", *(["novo_cliente"] if "novo_cliente" in df.columns else [])]


def statement(daily: DataFrame) -> DataFrame:
    """Per centre, customer (and new-customer flag, when present) and bill: daily amounts
    and rounded daily shares summed."""
    return daily.groupBy(*_customer_keys(daily), "titulo").agg(
        F.sum("liquido").cast("decimal(18,2)").alias("liquido"),
        F.sum("repasse").cast("decimal(18,2)").alias("repasse"),
        F.max("pct_repasse").alias("pct_repasse"),
    )


def in_close(df: DataFrame, as_of) -> Column:
    """Rows that belong to the closing of the month before ``as_of``: that month's rows,
    and every row of a new customer when the frame carries ``novo_cliente``."""
    first, last = closed_month(as_of)
    cond = F.col("dt_baixa").between(F.lit(first), F.lit(last))
    if "novo_cliente" in df.columns:
        cond = cond | (F.col("novo_cliente") == "S")
    return cond


def month_close_from(daily: DataFrame, as_of) -> DataFrame:
    """Closed-month statement per centre and customer; new customers (flagged with
    ``novo_cliente``) contribute their whole history."""
    return (
        daily.where(in_close(daily, as_of))
        .groupBy(*_customer_keys(daily))
        .agg(
            F.sum("liquido").cast("decimal(18,2)").alias("liquido"),
            F.sum("repasse").cast("decimal(18,2)").alias("repasse"),
        )
    )


def subtotals(stmt: DataFrame) -> DataFrame:
    """Statement lines plus a subtotal per customer and a total per centre.

    One grouping-sets aggregate; the centre's percentage is carried with ``max``, never
    summed.
    """
    g = stmt.groupingSets(
        [["cod_centro_custo", "cliente", "titulo"], ["cod_centro_custo", "cliente"], ["cod_centro_custo"]],
        "cod_centro_custo",
        "cliente",
        "titulo",
    ).agg(
        F.sum("liquido").cast("decimal(18,2)").alias("liquido"),
        F.sum("repasse").cast("decimal(18,2)").alias("repasse"),
        F.max("pct_repasse").alias("pct_repasse"),
        F.grouping_id().alias("_gid"),
    )
    nivel = F.when(F.col("_gid") == 0, "linha").when(F.col("_gid") == 1, "cliente").otherwise("centro")
    return g.select(
        nivel.alias("nivel"), "cod_centro_custo", "cliente", "titulo", "liquido", "repasse", "pct_repasse"
    )


def monthly_pivot(daily: DataFrame, months: list[str]) -> DataFrame:
    """One row per centre, customer and bill with received and share amounts per month.

    Months are a parameter, so the output columns are known before the data is read; the
    pivot is a conditional aggregate in one pass.
    """
    ym = F.date_format("dt_baixa", "yyyy-MM")
    aggs = []
    for m in months:
        y, mo = int(m[:4]), int(m[5:7])
        label = month_label(y, mo)
        aggs.append(F.coalesce(F.sum(F.when(ym == m, F.col("liquido"))), F.lit(0)).cast("decimal(18,2)").alias(f"{label}_bruto"))
        aggs.append(F.coalesce(F.sum(F.when(ym == m, F.col("repasse"))), F.lit(0)).cast("decimal(18,2)").alias(f"{label}_liquido"))
    return daily.groupBy("cod_centro_custo", "cliente", "titulo").agg(*aggs)


def partner_share_tables(
    receipt_rows: DataFrame,
    centres: DataFrame,
    as_of,
    fresh: DataFrame | None = None,
    port_sales: DataFrame | None = None,
    months: list[str] | None = None,
) -> dict[str, DataFrame]:
    """Detail, summary, closing and tracking statements plus the consolidated table.

    With ``fresh`` (new customers per centre, see ``customers.new_customers``) the
    statements carry ``novo_cliente`` and new customers close with their whole history.
    With ``port_sales`` (``portfolio_with_sales_from``) the contract tracking table is added.
    The monthly tracking covers ``months`` ('yyyy-MM'), by default the first to the last receipt.
    """
    rows = receipt_rows if fresh is None else mark_new_customers(receipt_rows, fresh)
    daily = daily_share(receipt_rows)
    if fresh is not None:
        daily = mark_new_customers(daily, fresh)
    stmt = statement(daily)
    close = month_close_from(daily, as_of)
    detail = rows.where(in_close(rows, as_of) | (F.col("historico_completo") == "S"))
    tables = {
        "extrato_analitico": detail.drop("tipo_coluna", "historico_completo"),
        "extrato_resumo": subtotals(stmt),
        "fechamento_mes": close,
        "acompanhamento": monthly_pivot(daily, months or months_with_receipts(daily)),
        "consolidado_geral_analitico": rows.drop("tipo_coluna", "historico_completo"),
    }
    if port_sales is not None:
        tables["acompanhamento_contrato"] = contract_tracking_from(daily, port_sales)
    return tables


def months_with_receipts(daily: DataFrame) -> list[str]:
    """Every month from the first receipt to the last, as 'yyyy-MM'."""
    first, last = daily.agg(F.min("dt_baixa"), F.max("dt_baixa")).first()
    if first is None:
        return []
    span = range(first.year * 12 + first.month - 1, last.year * 12 + last.month)
    return [f"{m // 12:04d}-{m % 12 + 1:02d}" for m in span]


PARTNER_SHARE_COLUMNS = [
    "cod_centro_custo", "source_file", "row_no", "dt_baixa", "cliente", "titulo", "base", "pct_repasse", "repasse",
]


def partner_share_mart(
    spark: SparkSession,
    base_dir: str,
    as_of=DEFAULT_AS_OF,
    out_dir: str | None = None,
    registry: DataFrame | None = None,
    sales: DataFrame | None = None,
) -> DataFrame:
    """Per-receipt partner shares of all active centres. With ``out_dir``, writes every
    statement partitioned by centre, plus the consolidated analytic table. A unit
    ``registry`` adds the new-customer flag to the statements; ``sales`` (contracted value
    per bill) adds the contract tracking table."""
    rows = receipts_of(spark, base_dir)
    if out_dir:
        centres = read_centres(spark, base_dir)
        fresh = None
        if registry is not None:
            from canteiro.plans.customers import new_customers

            fresh = new_customers(registry, centres, as_of)
        port_sales = None
        if sales is not None:
            port_sales = portfolio_with_sales_from(portfolio_of(spark, base_dir, as_of), sales)
        tables = partner_share_tables(rows, centres, as_of, fresh, port_sales)
        for name, df in tables.items():
            df.write.mode("overwrite").partitionBy("cod_centro_custo").parquet(f"{out_dir}/{name}")
    return rows.select(*PARTNER_SHARE_COLUMNS)


def partner_share_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    return daily_share(receipts_of(spark, base_dir)).drop("pct_repasse")


def customer_statement(spark: SparkSession, base_dir: str) -> DataFrame:
    return statement(daily_share(receipts_of(spark, base_dir)))


def month_close(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return month_close_from(daily_share(receipts_of(spark, base_dir)), as_of)


def statement_subtotals(spark: SparkSession, base_dir: str) -> DataFrame:
    return subtotals(statement(daily_share(receipts_of(spark, base_dir))))


def monthly_share_pivot(spark: SparkSession, base_dir: str, months=("2025-01", "2025-02")) -> DataFrame:
    return monthly_pivot(daily_share(receipts_of(spark, base_dir)), list(months))


def centre_close_summary(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Closed-month net received and share per active centre, zero when it has no rows."""
    close = month_close_from(daily_share(receipts_of(spark, base_dir)), as_of)
    per_centre = close.groupBy("cod_centro_custo").agg(
        F.sum("liquido").alias("liquido"), F.sum("repasse").alias("repasse")
    )
    centres = read_centres(spark, base_dir).where(upper_clean("ativo") == "S").select(
        F.col("cod_centro_custo").cast("bigint").alias("cod_centro_custo"),
        F.col("pct_repasse").cast("decimal(12,8)").alias("pct_repasse"),
    )
    return centres.join(per_centre, "cod_centro_custo", "left").select(
        "cod_centro_custo",
        F.coalesce("liquido", F.lit(0)).cast("decimal(18,2)").alias("liquido"),
        "pct_repasse",
        F.coalesce("repasse", F.lit(0)).cast("decimal(18,2)").alias("repasse"),
    )


def statements_to_export(receipt_rows: DataFrame, as_of) -> DataFrame:
    """Receipts of the closed month for every active centre, plus all earlier receipts of
    centres that keep full history, with year and month partition columns."""
    first, last = closed_month(as_of)
    in_month = F.col("dt_baixa").between(F.lit(first), F.lit(last))
    earlier = (F.col("dt_baixa") < F.lit(first)) & (F.col("historico_completo") == "S")
    return receipt_rows.where(in_month | earlier).withColumns(
        {"ano": F.year("dt_baixa"), "mes": F.month("dt_baixa")}
    )


def export_statements_by_period(
    spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF, out_dir: str | None = None
) -> DataFrame:
    """Partition listing (centre, year, month, rows, net received) of the statement export.

    With ``out_dir``, the statements are written there partitioned by centre, year and
    month; partitions of other months stay. The listing is computed from the same plan.
    """
    rows = statements_to_export(receipts_of(spark, base_dir), as_of)
    if out_dir:
        rows.drop("tipo_coluna", "historico_completo").write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        ).partitionBy("cod_centro_custo", "ano", "mes").parquet(out_dir)
    return rows.groupBy("cod_centro_custo", "ano", "mes").agg(
        F.count(F.lit(1)).alias("n_linhas"), F.sum("liquido").cast("decimal(18,2)").alias("liquido")
    )


# ------------------------------------------------------------------ open receivables


def open_items(grid: DataFrame) -> DataFrame:
    """Typed open-receivable lines: from row 9, a customer present, footers removed."""
    rows = grid.where(
        F.col("source_file").startswith(OPEN_ITEMS)
        & (F.col("row_no") >= 9)
        & cell_text(1).isNotNull()
        & ~is_footer(cell(1))
    )
    return rows.select(
        "source_file",
        "row_no",
        F.regexp_extract("source_file", r"^a_receber_(\d+)_", 1).try_cast("bigint").alias("cod_centro_custo"),
        F.try_to_date(cell_text(0), "dd/MM/yyyy").alias("data_vecto"),
        upper_clean(cell(1)).alias("cliente"),
        cell_text(7).try_cast("bigint").alias("titulo"),
        br_decimal(cell(16)).alias("saldo_atual"),
        br_decimal(cell(24)).alias("total"),
    )


def portfolio(items: DataFrame, as_of) -> DataFrame:
    """Per customer and bill: balance overdue before the cut, balance not yet due, their sum."""
    cut, _ = closed_month(as_of)
    saldo = F.coalesce(F.col("saldo_atual"), F.lit(0))
    before = F.col("data_vecto") < F.lit(cut)
    after = F.col("data_vecto") >= F.lit(cut)
    return (
        items.groupBy("cliente", "titulo")
        .agg(
            F.coalesce(F.sum(F.when(before, saldo)), F.lit(0)).cast("decimal(18,2)").alias("inadimplente"),
            F.coalesce(F.sum(F.when(after, saldo)), F.lit(0)).cast("decimal(18,2)").alias("a_vencer"),
            F.coalesce(F.sum("total"), F.lit(0)).cast("decimal(18,2)").alias("total"),
        )
        .withColumn("carteira_total", (F.col("inadimplente") + F.col("a_vencer")).cast("decimal(18,2)"))
        .select("cliente", "titulo", "inadimplente", "a_vencer", "carteira_total", "total")
    )


def receivables_portfolio(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return portfolio(open_items(read_grid(spark, base_dir, OPEN_ITEMS)), as_of)


def last_complete_period(spark: SparkSession, base_dir: str) -> DataFrame:
    """Latest month per centre with both a receipts report and an open-receivables report."""
    grid = read_grid(spark, base_dir)
    receipts_kind = (
        grid.where(F.col("source_file").startswith(RECEIPTS))
        .select(
            F.regexp_extract("source_file", FILE_PATTERN, 1).try_cast("bigint").alias("cod_centro_custo"),
            F.regexp_extract("source_file", FILE_PATTERN, 2).alias("mes"),
        )
        .distinct()
    )
    stamp = F.try_to_date(F.substring(cell_text(0), 1, 10), "dd/MM/yyyy")
    open_kind = (
        grid.where(F.col("source_file").startswith(OPEN_ITEMS) & (F.col("row_no") == 1))
        .select(
            F.regexp_extract("source_file", r"^a_receber_(\d+)_", 1).try_cast("bigint").alias("cod_centro_custo"),
            F.date_format(stamp, "yyyyMM").alias("mes"),
        )
        .where(F.col("mes").isNotNull())
        .distinct()
    )
    both = receipts_kind.join(open_kind, ["cod_centro_custo", "mes"], "inner")
    return both.groupBy("cod_centro_custo").agg(F.max("mes").alias("mes"))


# ------------------------------------------------------------------ contracted sales


def portfolio_with_sales_from(port: DataFrame, sales: DataFrame) -> DataFrame:
    """Open portfolio (per customer and bill) joined with contracted sale values by bill.

    ``sales`` has ``titulo, vgv_vendido, cliente``; a bill listed twice keeps its largest
    value. The join is a full outer join on the bill, so bills sold but without open
    balance and open bills without a sale value both stay. The portfolio's customer name
    wins over the sales list's.
    """
    s = (
        sales.where(F.col("titulo").isNotNull())
        .groupBy("titulo")
        .agg(F.max("vgv_vendido").alias("vgv_vendido"), F.min(upper_clean("cliente")).alias("_cliente_vgv"))
    )
    joined = port.join(s, "titulo", "full")
    return joined.select(
        "titulo",
        F.coalesce(F.col("cliente"), F.col("_cliente_vgv")).alias("cliente"),
        "inadimplente",
        "a_vencer",
        "carteira_total",
        "total",
        F.col("vgv_vendido").cast("decimal(18,2)").alias("vgv_vendido"),
    )


def contract_tracking_from(daily: DataFrame, port_sales: DataFrame) -> DataFrame:
    """Per centre, customer and bill: received to date against the contracted sale value.

    ``valor_liquido_total`` is everything received; ``valor_liquido_repasse`` its rounded
    share; ``contrato_total`` adds the open portfolio; ``check`` is that minus the sale
    value; ``total_por_cliente`` is the rounded share of the sale value and
    ``valor_a_repassar`` what is still to pass on. Bills without a sale value (cancelled
    sales) are dropped. The portfolio side is reduced to one row per bill before the join.
    """
    received = daily.groupBy("cod_centro_custo", "cliente", "titulo").agg(
        F.sum("liquido").cast("decimal(18,2)").alias("valor_liquido_total"),
        F.max("pct_repasse").alias("pct_repasse"),
    )
    by_bill = (
        port_sales.where(F.col("titulo").isNotNull())
        .groupBy("titulo")
        .agg(
            F.min_by(
                F.struct("inadimplente", "a_vencer", "carteira_total", "vgv_vendido"),
                F.coalesce(F.col("cliente"), F.lit("")),
            ).alias("_cr")
        )
        .select("titulo", "_cr.*")
    )
    t = received.join(by_bill, "titulo", "left").where(F.col("vgv_vendido").isNotNull())
    pct = F.col("pct_repasse")
    share = F.bround(F.col("valor_liquido_total") * pct, 2).cast("decimal(18,2)")
    contract = (F.col("valor_liquido_total") + F.coalesce(F.col("carteira_total"), F.lit(0))).cast("decimal(18,2)")
    per_client = F.bround(F.col("vgv_vendido") * pct, 2).cast("decimal(18,2)")
    return t.select(
        "cod_centro_custo",
        "cliente",
        "titulo",
        "valor_liquido_total",
        "pct_repasse",
        share.alias("valor_liquido_repasse"),
        "inadimplente",
        "a_vencer",
        "carteira_total",
        "vgv_vendido",
        contract.alias("contrato_total"),
        (contract - F.col("vgv_vendido")).cast("decimal(18,2)").alias("check"),
        per_client.alias("total_por_cliente"),
        (per_client - share).cast("decimal(18,2)").alias("valor_a_repassar"),
    )


def portfolio_of(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return portfolio(open_items(read_grid(spark, base_dir, OPEN_ITEMS)), as_of)


def daily_share_of(spark: SparkSession, base_dir: str) -> DataFrame:
    return daily_share(receipts_of(spark, base_dir))
