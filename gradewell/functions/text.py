"""Text normalisation for names and categories."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    length,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    substr,
    substring,
    transform,
    upper,
    when,
)

from gradewell import policy
from gradewell.functions.reuse import built_once

_OUTER_WHITESPACE_PATTERN = (
    r"\A\p{IsWhite_Space}++|(?<!\p{IsWhite_Space})\p{IsWhite_Space}++\z"
)
_CHARACTER_RUN_PATTERN = r"\p{L}+|\P{L}+"
_TITLE_CASE_PATTERN = r"\A\p{Lu}\p{Ll}*+(?:\P{L}++\p{Lu}\p{Ll}*+)*+\z"


def _capitalise(run: Column) -> Column:
    first = substring(run, 1, 1)
    # Lowercase the whole run because the lowercase form of Greek sigma depends on the adjacent characters.
    rest = substr(lower(run), length(lower(first)) + 1)
    return when(run.rlike(r"\A\p{L}"), concat(upper(first), rest)).otherwise(run)


def title_case(text: Column) -> Column:
    """Trim leading and trailing Unicode whitespace and capitalise each run of letters.

    `initcap` only treats spaces as word boundaries, so it would turn "d'orva 2nd-line" into "D'orva 2nd-line"
    instead of "D'Orva 2Nd-Line". Most values are already normalised and skip the conversion.
    """
    runs = regexp_extract_all(
        regexp_replace(text, _OUTER_WHITESPACE_PATTERN, ""),
        lit(_CHARACTER_RUN_PATTERN),
        0,
    )
    return when(text.rlike(_TITLE_CASE_PATTERN), text).otherwise(
        array_join(transform(runs, _capitalise), "")
    )


@built_once
def clean_label(column: str, source: str | None = None) -> Column:
    """Normalise a name or category `column` and fill nulls with its default label. Reads from `source` if given."""
    raw = col(source or column)
    normalised = when(
        raw.isNull(),
        policy.UNKNOWN_SUPERVISOR if column == "supervisor" else policy.MISSING_LABEL,
    )
    if column in policy.ALLOWED_VALUES:
        normalised = normalised.when(raw.isin(*policy.ALLOWED_VALUES[column]), raw)
    return normalised.otherwise(title_case(raw))
