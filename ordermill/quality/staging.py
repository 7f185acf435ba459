"""Type casting and cleaning of raw order lines."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.functions import casts
from ordermill.functions.text import title_case, trim
from ordermill.schemas import SOURCE_COLUMNS

# Ids are compared exactly as they appear in the source.
_PASSTHROUGH_COLUMNS = ("order_id", "customer_id")

_COLUMN_PARSERS = {
    "order_date": casts.to_date,
    "customer_email": F.lower,
    "product_name": title_case,
    "category": title_case,
    "quantity": casts.to_integer,
    "unit_price": casts.to_money,
    "revenue": casts.to_money,
    "shipping_state": F.upper,
}


def parse_order_lines(raw: DataFrame) -> DataFrame:
    """Trim, cast and normalise the source columns; other columns pass through. Unparseable values become null."""
    trimmed = raw.withColumns(
        {
            name: trim(name)
            for name in SOURCE_COLUMNS
            if name not in _PASSTHROUGH_COLUMNS
        }
    )
    return trimmed.withColumns(
        {name: parser(F.col(name)) for name, parser in _COLUMN_PARSERS.items()}
    )
