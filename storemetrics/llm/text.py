"""Column expressions for document text."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"


def sanitize_text(column: str = "text") -> Column:
    """Return the column aliased as `text`, with nulls converted to empty strings and invalid UTF-8 replaced."""
    return F.make_valid_utf8(F.coalesce(F.col(column).cast("string"), F.lit(""))).alias(
        "text"
    )


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters only, so the result is the same in every locale and engine."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def word_count(text: Column) -> Column:
    """Count the words delimited by ASCII whitespace."""
    return F.regexp_count(text, F.lit(WORD)).cast("bigint")


def row_key(docs: DataFrame) -> Column:
    """Build a non-null document join key that distinguishes different texts with the same id."""
    return F.struct(docs["doc_id"], F.xxhash64(docs["text"]).alias("text_hash"))
