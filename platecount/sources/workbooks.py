"""Read monthly workbooks: one .xlsx file per market and month, with the data on its last sheet."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platecount.sources import xlsx
from platecount.sources.outcomes import was_fetched

# The header's row number and the label expected in its column A.
HEADER_ROW = 9
HEADER_LABEL = "Marken / marques"


def read_workbooks(releases: DataFrame) -> DataFrame:
    """Explode each ``body`` into the rows below its header, as 0-based ``row_idx`` and ``cells``.

    ``readable`` is false if the file was not fetched, can't be opened or lacks the header. Such
    files and empty sheets yield one row with null cells, so that every release is accounted for.
    """
    decode_udf = F.arrow_udf(xlsx.last_sheets, xlsx.SHEET_TYPE)
    has_header = F.exists(
        "sheet",
        lambda row: (row["row_no"] == HEADER_ROW) & (row["cells"][0] == HEADER_LABEL),
    )
    data_rows = F.filter(
        "sheet", lambda row: F.col("readable") & (row["row_no"] > HEADER_ROW)
    )
    return (
        releases.withColumn("sheet", decode_udf(F.when(was_fetched(), F.col("body"))))
        .withColumn("readable", has_header.eqNullSafe(True))
        .select("*", F.inline_outer(data_rows))
        .withColumn("row_idx", F.col("row_no") - (HEADER_ROW + 1))
        .drop("body", "sheet", "row_no")
    )
