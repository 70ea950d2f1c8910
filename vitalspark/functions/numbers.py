"""SQL expressions for cleaning, parsing and formatting numbers."""

_DECIMAL_PATTERN = r"\A *[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)? *\z"


def finite_or_null(number: str) -> str:
    """Replace NaN and infinite values with null, since they represent missing data."""
    return f"IF(abs({number}) < double('Infinity'), {number}, NULL)"


def whole_number(number: str) -> str:
    """Cast a DOUBLE to BIGINT, or return null if it has a fractional part or is out of range."""
    return f"IF({number} % 1 = 0, try_cast({number} AS BIGINT), NULL)"


def parse_number(text: str) -> str:
    """Parse a decimal string with optional sign, fraction and exponent as a DOUBLE. Invalid input yields null."""
    return f"IF({text} RLIKE r'{_DECIMAL_PATTERN}', try_cast({text} AS DOUBLE), NULL)"


def format_fixed_point(number: str, decimals: int) -> str:
    """Format a number to ``decimals`` decimal places, rounding half away from zero. Missing values yield null."""
    # Casting to DECIMAL is much cheaper than format_string, which is only the fallback for values that overflow it.
    rounded = f"string(try_cast({number} AS DECIMAL(38, {decimals})))"
    fallback = f"IF({finite_or_null(number)} IS NULL, NULL, format_string('%.{decimals}f', double({number})))"
    return f"coalesce({rounded}, {fallback})"
