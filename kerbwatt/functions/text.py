"""SQL expressions for cleaning and parsing labels, codes and numbers in string columns."""


def clean_label(label: str) -> str:
    """Trim and uppercase a label, preserving accents."""
    return f"upper(trim({label}))"


def is_plain_number(text: str) -> str:
    """Check whether a string is a plain number: an optional sign, digits, and optional decimals after a point."""
    return rf"trim({text}) RLIKE r'\A[+-]?[0-9]+(\.[0-9]+)?\z'"


def parse_plain_number(text: str) -> str:
    """Parse a plain number as a DOUBLE. Any other format, including a decimal comma, returns null."""
    return f"if({is_plain_number(text)}, try_cast({text} AS DOUBLE), NULL)"


def extract_municipality_code(area_id: str = "area_id") -> str:
    """Extract the municipality code from the first four characters of an area code."""
    return f"left({area_id}, 4)"
