"""Column expressions: native Spark functions composed into reusable helpers."""

from tessera.functions.dates import parse_month_day_year, age_in_years, with_date_parts
from tessera.functions.strings import capitalize_words, title_case_words, html_escape

__all__ = ["parse_month_day_year", "age_in_years", "with_date_parts",
           "capitalize_words", "title_case_words", "html_escape"]
