"""Building blocks for the reference SQL kept beside each job (DuckDB
dialect), used to check the Spark plans on the same Parquet tables."""


def is_nan_sql(col: str) -> str:
    """True for NaN.  Tested on the text form: DuckDB may fold ``isnan`` to
    false from Parquet column statistics that leave NaN out."""
    return f"(lower({col}::VARCHAR) IN ('nan', '-nan'))"


def nan_as_null_sql(col: str) -> str:
    return f"CASE WHEN {is_nan_sql(col)} THEN NULL ELSE {col} END"
