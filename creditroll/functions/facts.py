"""Parse dates and amounts from infobox values. Unrecognised formats and numeric overflows return null."""

from creditroll.functions.sqltext import find_first, let

# Captures the first number, including thousands separators and decimals, and an optional unit after any spaces.
_FIRST_NUMBER = r"([0-9]++(?:,[0-9]{3}(?![0-9]))*+(?:\.[0-9]++)?+)(?i: |&nbsp;)*+((?i:min|million|billion)?)"
_FILM_DATE_PARTS = r"(?i)\{\{ *+film date *+\|([^}]*+)"
_YEAR_MONTH_DAY = (
    r"\A *+0*+([0-9]{1,4}) *+\| *+0*+([0-9]{1,2}) *+\| *+0*+([0-9]{1,2}) *+(?:\||\z)"
)


def _extract_first_number(value: str) -> str:
    return f"replace({find_first(value, _FIRST_NUMBER, 1)}, ',')"


def _extract_unit(value: str) -> str:
    return f"lower({find_first(value, _FIRST_NUMBER, 2)})"


def film_date(value: str) -> str:
    """Parse the first ``{{Film date|year|month|day`` template, returning null for an incomplete or invalid date."""
    year, month, day = (
        find_first("parts", _YEAR_MONTH_DAY, group) for group in (1, 2, 3)
    )
    date = f"try_cast(concat_ws('-', lpad({year}, 4, '0'), {month}, {day}) AS date)"
    return let(
        "parts",
        find_first(value, _FILM_DATE_PARTS, 1),
        f"if({day} != '', {date}, NULL)",
    )


def minutes(value: str) -> str:
    """Parse the first number as a duration in minutes, if it is an integer followed by "min"."""
    integer_part = find_first(
        _extract_first_number(value), r"\A([0-9]++)(?:\.0++)?\z", 1
    )
    return f"if({_extract_unit(value)} = 'min', try_cast({integer_part} AS int), NULL)"


def amount(value: str) -> str:
    """Parse the first number, scaling it if "million" or "billion" follows. Currencies are ignored."""
    exponent = f"CASE {_extract_unit(value)} WHEN 'million' THEN 'E6' WHEN 'billion' THEN 'E9' ELSE '' END"
    return f"nullif(try_cast({_extract_first_number(value)} || {exponent} AS double), double('inf'))"
