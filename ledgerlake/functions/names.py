"""Column name helpers for DataFrames with arbitrary schemas."""

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def unique_column_name(prefix: str, *dfs: DataFrame) -> str:
    """Generate a column name not used by any of the DataFrames, ignoring case."""
    existing_names = {name.lower() for df in dfs for name in df.columns}
    return next(
        name for n in count() if (name := f"_{prefix}_{n}") not in existing_names
    )


def quoted_col(name: str) -> Column:
    """Reference a column by its literal name, even if it contains dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")
