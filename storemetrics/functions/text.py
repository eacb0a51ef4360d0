"""Column expressions for formatting product names and normalizing contact details for matching."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F


def product_label(brand: Column, category: Column, model: Column) -> Column:
    """Concatenate brand, category and model (only its first character uppercased). Return null if any is null."""
    capitalized = F.concat(
        F.upper(F.left(model, F.lit(1))), F.lower(F.substr(model, F.lit(2)))
    )
    return F.concat(brand, F.lit(" "), category, F.lit(" "), capitalized)


def normalize_email(email: Column | str) -> Column:
    """Trim spaces and lowercase ASCII letters. Return null if the result is empty."""
    return F.nullif(
        F.translate(F.trim(email), ascii_uppercase, ascii_lowercase), F.lit("")
    )


def normalize_phone(phone: Column) -> Column:
    """Strip non-digit characters. Return null for placeholder values with no non-zero digit."""
    return F.when(phone.rlike("[1-9]"), F.regexp_replace(phone, "[^0-9]", ""))
