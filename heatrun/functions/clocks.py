"""Expressions for logger clock times, represented as plain seconds to avoid time zone and calendar effects."""

from heatrun.functions.sql import text

SECONDS_PER_DAY = 86_400

_CLOCK_PATTERN = r"\A([01]?[0-9]|2[0-3]):[0-5]?[0-9]:[0-5]?[0-9]\z"
_MINUTE_CLOCK_PATTERN = r"\A[0-5]?[0-9]:[0-5]?[0-9]\.[0-9]{1,6}\z"


def clock_seconds(clock: str) -> str:
    """Parse ``H:M:S`` into seconds since midnight; null for any other format."""
    hours = f"try_cast(substring_index({clock}, ':', 1) AS int)"
    minutes = (
        f"try_cast(substring_index(substring_index({clock}, ':', 2), ':', -1) AS int)"
    )
    seconds = f"try_cast(substring_index({clock}, ':', -1) AS int)"
    return f"if({clock} RLIKE {text(_CLOCK_PATTERN)}, {hours} * 3600 + {minutes} * 60 + {seconds}, NULL)"


def parse_minute_clock_micros(clock: str) -> str:
    """Parse ``M:S.f``, which wraps every hour, into exact microseconds; null for any other format."""
    minutes = f"try_cast(substring_index({clock}, ':', 1) AS bigint)"
    seconds = f"try_cast(substring_index(substring_index({clock}, ':', -1), '.', 1) AS bigint)"
    fraction = f"try_cast(rpad(substring_index({clock}, '.', -1), 6, '0') AS bigint)"
    return f"if({clock} RLIKE {text(_MINUTE_CLOCK_PATTERN)}, ({minutes} * 60 + {seconds}) * 1000000 + {fraction}, NULL)"


def day_fraction_seconds(fraction: str) -> str:
    """Convert a spreadsheet time (a fraction of a day) to the nearest second of the day."""
    return f"int(pmod(floor(pmod({fraction}, 1D) * {SECONDS_PER_DAY} + 0.5D), {SECONDS_PER_DAY}))"


def format_hours_minutes(seconds: str) -> str:
    """Format whole seconds as ``HH:mm``, wrapping every 24 hours."""
    hours = _zero_pad(f"pmod({seconds}, {SECONDS_PER_DAY}) div 3600")
    return f"concat({hours}, ':', {_zero_pad(f'pmod({seconds}, 3600) div 60')})"


def format_clock(seconds: str) -> str:
    """Format whole seconds as ``HH:mm:ss``, wrapping every 24 hours."""
    return f"concat({format_hours_minutes(seconds)}, ':', {_zero_pad(f'pmod({seconds}, 60)')})"


def add_seconds(timestamp: str, seconds: str) -> str:
    """Add whole seconds to a ``TIMESTAMP_NTZ`` value."""
    return f"({timestamp} + ({seconds}) * INTERVAL '1' SECOND)"


def seconds_between(start: str, end: str) -> str:
    """Return the seconds between two ``TIMESTAMP_NTZ`` values, rounded down."""
    return f"bigint(floor(cast({end} - {start} AS decimal(24, 6))))"


def _zero_pad(number: str) -> str:
    return f"lpad(string({number}), 2, '0')"
