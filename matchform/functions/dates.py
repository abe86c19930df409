"""Football calendar helpers. Seasons start on 1 August and weeks on Monday. Results are time zone independent."""

from datetime import date

from matchform.functions import sql

SEASON_START_MONTH = 8


def get_season_year(day: date) -> int:
    """Return the start year of the season containing ``day``."""
    return day.year - (day.month < SEASON_START_MONTH)


def season_start_literal(season: int) -> str:
    """Return the season's start timestamp as a literal, so filters on it are pushed down to the Parquet scan."""
    return sql.timestamp(date(season, SEASON_START_MONTH, 1))


def season_start_year(ts_expr: str) -> str:
    """Return SQL for the start year of the season containing a timestamp."""
    return f"(year({ts_expr}) - if(month({ts_expr}) < {SEASON_START_MONTH}, 1, 0))"


def format_season_label(start_year: str) -> str:
    """Return SQL that formats a start year as a season label, such as ``2019/2020``."""
    return f"concat({start_year}, '/', {start_year} + 1)"


def season_label(ts_expr: str) -> str:
    """Return SQL for the label of the season containing a timestamp."""
    return format_season_label(season_start_year(ts_expr))


def week_start(ts_expr: str) -> str:
    """Return SQL that truncates a timestamp to the Monday of its week."""
    return f"trunc(CAST({ts_expr} AS DATE), 'week')"


def epoch_seconds(ts_expr: str) -> str:
    """Return SQL for whole seconds since the Unix epoch, interpreting the timestamp as UTC."""
    seconds_of_day = (
        f"hour({ts_expr}) * 3600 + minute({ts_expr}) * 60 + second({ts_expr})"
    )
    return f"(unix_date(CAST({ts_expr} AS DATE)) * 86400L + {seconds_of_day})"
