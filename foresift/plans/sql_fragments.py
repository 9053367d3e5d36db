"""DuckDB SQL fragments shared by the reference queries of multiple jobs."""


def nan_to_null_sql(expr: str) -> str:
    """Return a SQL expression that converts NaN to null.

    Parquet statistics exclude NaN, so DuckDB may incorrectly optimise ``isnan`` to false. Checking the string
    representation avoids this.
    """
    return f"if(({expr})::VARCHAR LIKE '%nan', NULL, {expr})"
