"""canteiro: Spark jobs for construction-company ERP exports.

The package turns raw ERP and invoice-portal extracts (every field as text, Brazilian
number and date formats, print-style report grids) into typed star schemas and marts.

Layout:
    functions/  column expressions: number, date, text, band and flag parsing
    sources/    table readers, CSV and workbook landing, HTML rosters, sinks
    operators/  reusable DataFrame operators: ordered dedupe, dense ids, grid fills,
                integrity audits
    plans/      the business jobs (payables, purchasing, receivables, loans, ...)
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
