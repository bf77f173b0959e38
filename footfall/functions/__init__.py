"""Column functions: lenient typing of feed text, calendar helpers and the
JSON record codec. All are native Spark expressions (no Python UDFs), so they
run inside whole-stage code generation."""

from footfall.functions.parsing import (parse_count, parse_coordinate, parse_timestamp,
                                        widen_coordinate)
from footfall.functions.calendar import (hour_of_day, month_name, reporting_period_month,
                                         reporting_period_year, utc_date, utc_hour_start,
                                         weekday_name)

__all__ = ["parse_count", "parse_coordinate", "parse_timestamp", "widen_coordinate",
           "hour_of_day", "month_name", "reporting_period_month", "reporting_period_year",
           "utc_date", "utc_hour_start", "weekday_name"]
