"""Date and timestamp helpers that are independent of the session time zone."""

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND


@dataclass(frozen=True)
class Period:
    """An inclusive date range."""

    start: date = date.min
    end: date = date.max

    def __str__(self) -> str:
        return "..".join(
            "" if day in (date.min, date.max) else str(day)
            for day in (self.start, self.end)
        )

    @classmethod
    def days_before(cls, day: date, num_days: int) -> "Period":
        """Return the period of ``num_days`` full days ending the day before ``day``."""
        return cls(day - timedelta(num_days), day - timedelta(1))

    @classmethod
    def month_before(cls, day: date) -> "Period":
        """Return the calendar month before the one containing ``day``."""
        end = day.replace(day=1) - timedelta(1)
        return cls(end.replace(day=1), end)

    def holds(self, column: str = "order_date") -> Column:
        """Check whether a date column falls within the period."""
        return F.expr(
            f"{column} >= DATE'{self.start}' AND {column} <= DATE'{self.end}'"
        )


def is_in_dates(column: str, dates: Iterable[date]) -> Column:
    """Check whether a date column is in ``dates``, using literals to enable partition pruning."""
    literals = ", ".join(f"DATE'{day}'" for day in dates)
    return F.expr(f"{column} IN ({literals})" if literals else "false")


def collect_distinct_dates(df: DataFrame, column: str = "load_date") -> list[date]:
    """Collect distinct non-null dates in ascending order. Dates have low cardinality, so this is safe at any scale."""
    return sorted(
        day for (day,) in df.select(column).distinct().collect() if day is not None
    )


def create_dates_df(
    spark: SparkSession, dates: Iterable[date], column: str
) -> DataFrame:
    """Create a DataFrame with one row per date."""
    literals = ", ".join(f"DATE'{day}'" for day in dates)
    return spark.sql(
        f"SELECT explode(CAST(array({literals}) AS array<date>)) AS {column}"
    )


def utc_today() -> date:
    """Return the current UTC date."""
    return datetime.now(UTC).date()


def utc_date(column: str) -> Column:
    """Return the UTC date of a timestamp column."""
    micros = f"unix_micros({column})"
    return F.expr(
        f"date_from_unix_date(int(({micros} - pmod({micros}, {MICROS_PER_DAY})) div {MICROS_PER_DAY}))"
    )


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the exact number of microseconds between two timestamps."""
    return F.unix_micros(end) - F.unix_micros(start)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the seconds between two timestamps, including the fractional part."""
    return micros_between(start, end) / MICROS_PER_SECOND
