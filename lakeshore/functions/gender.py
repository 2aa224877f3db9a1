"""Gender vocabularies for the survey reports.

Three vocabularies are in use. Matching compares the lower-cased text with the words exactly;
nothing is trimmed, so ``'Male '`` matches no word, and NULL matches none.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Basic vocabulary: (male words, female words).
BASIC = (("male", "m"), ("female", "f"))
# Extended vocabulary: adds 'man' and 'woman'; 'w' is female and 'f' is not.
EXTENDED = (("male", "man", "m"), ("female", "woman", "w"))
# Normalizer vocabulary, used by normalize_gender.
NORMALIZED = (("m", "male", "man"), ("f", "female", "woman"))


def gender_flags(gender: Column, vocab=BASIC) -> tuple[Column, Column]:
    """(is_male, is_female) boolean columns; NULL gender gives false for both."""
    lowered = F.lower(gender)
    male_words, female_words = vocab
    return (F.coalesce(lowered.isin(*male_words), F.lit(False)),
            F.coalesce(lowered.isin(*female_words), F.lit(False)))


def _word_pattern(words) -> str:
    # Whole text, case-insensitive, optionally one trailing line feed; \z so that no other
    # line terminator is accepted at the end.
    return "(?i)^(?:" + "|".join(words) + ")\\n?\\z"


MALE_PATTERN = _word_pattern(NORMALIZED[0])
FEMALE_PATTERN = _word_pattern(NORMALIZED[1])


def normalize_gender(gender: Column) -> Column:
    """Free text to 'Male', 'Female' or 'Unknown' (NULL, padded or other words)."""
    return (F.when(gender.rlike(MALE_PATTERN), F.lit("Male"))
            .when(gender.rlike(FEMALE_PATTERN), F.lit("Female"))
            .otherwise(F.lit("Unknown")))


def normalize_gender_sql(arg: str) -> str:
    """The same rule as a SQL expression over ``arg``."""
    return (f"CASE WHEN {arg} RLIKE '{_sql_escape(MALE_PATTERN)}' THEN 'Male' "
            f"WHEN {arg} RLIKE '{_sql_escape(FEMALE_PATTERN)}' THEN 'Female' "
            f"ELSE 'Unknown' END")


def _sql_escape(pattern: str) -> str:
    return pattern.replace("\\", "\\\\").replace("'", "\\'")


def register_sql_functions(spark: SparkSession, name: str = "normalize_gender") -> str:
    """Register ``name(gender STRING) RETURNS STRING`` as a session SQL function.

    It is a SQL function body, so Catalyst inlines it like any built-in expression and no
    Python worker is involved. It is listed by ``spark.catalog.listFunctions()``.
    """
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(gender STRING) RETURNS STRING "
        f"RETURN {normalize_gender_sql('gender')}"
    )
    return name
