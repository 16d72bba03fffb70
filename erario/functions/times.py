"""SQL expressions for UTC dates and times, independent of the session time zone."""

# Day/month/year hour:minute, as in 06/02/2025 14:05.
LOG_TIME_PATTERN = r"[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}"

_SECONDS_PER_DAY = 86_400


def utc_date(timestamp: str) -> str:
    """Return an expression for the timestamp's UTC date."""
    return f"date_from_unix_date(int(floor(unix_seconds({timestamp}) / {_SECONDS_PER_DAY})))"


def format_log_time(timestamp: str) -> str:
    """Format the timestamp to match ``LOG_TIME_PATTERN``."""
    day = utc_date(timestamp)
    minute_of_day = f"(pmod(unix_seconds({timestamp}), {_SECONDS_PER_DAY}) div 60)"
    return f"""format_string('%02d/%02d/%04d %02d:%02d',
        day({day}), month({day}), year({day}), {minute_of_day} div 60, {minute_of_day} % 60)"""


def parse_log_time(text: str) -> str:
    """Parse text matching ``LOG_TIME_PATTERN`` as a timestamp; null if the date or time is invalid."""
    day, month, year, hour, minute = (
        f"int(substr({text}, {start}, {length}))"
        for start, length in [(1, 2), (4, 2), (7, 4), (12, 2), (15, 2)]
    )
    return f"try_make_timestamp(nullif({year}, 0), {month}, {day}, {hour}, {minute}, 0, 'UTC')"
