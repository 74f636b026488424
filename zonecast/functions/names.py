"""Normalization of place names into join keys."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

_WORD_PATTERN = f"[{string.ascii_uppercase}Ñ{string.digits}]++"
_NORMALIZED_NAME_PATTERN = rf"^{_WORD_PATTERN}(?: {_WORD_PATTERN})*+\z"
_TRIM_PATTERN = r"(?U)^\s++|(?<!\s)\s++\z"

# Private-use placeholder that protects Ñ during Unicode decomposition.
_PLACEHOLDER_CHAR = chr(0xE000)


def fold_name(name: str) -> Column:
    """Trim, uppercase, fold to ASCII except Ñ, and collapse whitespace, in that order.

    Folding uses Unicode compatibility decomposition (NFKD), so accents, ligatures and
    full-width forms all map to plain letters. There is no second trim, so removing a symbol can
    leave a leading or trailing space.

    Spark SQL has no decomposition function, so this calls the ICU library that ships with Spark.
    The call runs in the JVM and is skipped for names that are already normalized.
    """
    upper = f"upper(regexp_replace({name}, r'{_TRIM_PATTERN}', ''))"
    escaped = f"replace(replace({upper}, '{_PLACEHOLDER_CHAR}', ''), 'Ñ', '{_PLACEHOLDER_CHAR}')"
    decomposed = f"reflect('com.ibm.icu.text.Normalizer', 'decompose', {escaped}, true)"
    ascii_folded = rf"replace(regexp_replace({decomposed}, r'[^\x00-\x7F{_PLACEHOLDER_CHAR}]', ''), '{_PLACEHOLDER_CHAR}', 'Ñ')"
    collapsed = rf"regexp_replace({ascii_folded}, r'\s+', ' ')"
    return F.expr(
        f"CASE WHEN {name} NOT RLIKE r'{_NORMALIZED_NAME_PATTERN}' THEN {collapsed} ELSE {name} END"
    )
