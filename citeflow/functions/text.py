"""Type checks for raw strings and normalization of names, phone numbers and license plates."""

from pyspark.sql import Column
from pyspark.sql.functions import lit, lower, regexp_replace, replace, trim, upper, when

SHORT_INTEGER_PATTERN = r"^-?[0-9]{1,18}\z"


def is_integer(text: Column) -> Column:
    """Check for an optional minus sign followed by up to 18 digits, which always fits in a bigint."""
    return text.rlike(SHORT_INTEGER_PATTERN)


def normalize_text(text: Column | str) -> Column:
    """Trim and lowercase the text. Accents are preserved."""
    return lower(trim(text))


def normalize_phone(phone: Column | str) -> Column:
    """Strip non-digits from a phone number. Placeholders with no nonzero digit become null."""
    digits = regexp_replace(phone, "[^0-9]", "")
    return when(digits.rlike("[1-9]"), digits)


def normalize_plate(plate: Column | str) -> Column:
    """Uppercase a license plate, keeping only ASCII letters and digits."""
    return upper(regexp_replace(plate, "[^A-Za-z0-9]", ""))


def clean_column_name(name: Column) -> Column:
    """Remove all double quotes and surrounding whitespace from a header field."""
    return regexp_replace(replace(name, lit('"')), r"^\s+|\s+\z", "")
