"""Finding and redacting personal data. Built-in functions only, in one pass without a shuffle.

A regular expression proposes spans of each kind, a validator such as the Luhn or the mod-97 checksum confirms them,
and words nearby raise or lower their score. The patterns are possessive and anchored at the start of a run, so that
a megabyte of digits or letters neither overflows the stack nor takes quadratic time.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    forall,
    greatest,
    isnotnull,
    least,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    reverse,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    upper,
    when,
    zip_with,
)

from gradewell.functions.reuse import built_once
from gradewell.llm import corpus
from gradewell.llm.arrays import bind_once, prefix_scan, with_substring_slicer

MIN_SCORE = 0.5
CONTEXT_BEFORE, CONTEXT_AFTER = 40, 20
SUPPORT, OPPOSITION = 0.35, -0.3

# Words that announce a number which only looks personal.
NEGATIVE_CONTEXT_WORDS = (
    "build",
    "invoice",
    "isbn",
    "order",
    "serial",
    "sku",
    "tracking",
    "version",
)

_SPANS_SCHEMA = "array<struct<kind: string, start: int, end: int, score: double>>"
_CANDIDATE_SCHEMA = "struct<start: int, longest_first: int, rank: int, end: int>"


@dataclass(frozen=True)
class Recognizer:
    """One kind of personal data. A confirmed span of a `definite` kind is reported whatever its score.

    Every match must hold a digit or an at sign, as texts without either are not searched.
    """

    kind: str
    pattern: str
    is_valid: Callable[[Column], Column]
    score: float
    supporting_words: tuple[str, ...]
    definite: bool = False


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]+", "")


def is_card_number(value: Column) -> Column:
    """Whether a text has 13 to 19 digits that pass the Luhn check."""

    def weighted(digit: Column, from_right: Column) -> Column:
        product = digit.cast("int") * (from_right % 2 + 1)
        return when(product > 9, product - 9).otherwise(product)

    total = aggregate(
        transform(split(reverse(_extract_digits(value)), ""), weighted),
        lit(0),
        lambda a, b: a + b,
    )
    return when(
        length(_extract_digits(value)).between(13, 19), total % 10 == 0
    ).otherwise(False)


def is_account_number(value: Column) -> Column:
    """Whether a text has the length of an IBAN and, with its first four characters moved to the end, is 1 mod 97."""

    def fold(remainder: Column, character: Column) -> Column:
        number = conv(character, 36, 10).cast("int")
        return (remainder * when(number > 9, 100).otherwise(10) + number) % 97

    compact = replace(value, lit(" "))
    rotated = concat(substring(compact, 5, 30), substring(compact, 1, 4))
    return length(compact).between(15, 34) & (
        aggregate(split(rotated, ""), lit(0), fold) == 1
    )


def _is_ip_address(value: Column) -> Column:
    return forall(
        split(value, r"\."),
        lambda part: part.rlike(r"^0*+(?:25[0-5]|2[0-4][0-9]|1?[0-9]{0,2})$"),
    )


def _is_phone_number(value: Column) -> Column:
    return length(_extract_digits(value)).between(9, 15)


def _is_social_security_number(value: Column) -> Column:
    return ~value.rlike("^(?:000|666|9)|-00-|-0000$")


_CARD_CONTEXT_WORDS = (
    "amex",
    "card",
    "carte",
    "credit",
    "karte",
    "kreditkarte",
    "mastercard",
    "tarjeta",
    "visa",
)
_PHONE_CONTEXT_WORDS = (
    "call",
    "fax",
    "mobile",
    "phone",
    "tel",
    "telefon",
    "telephone",
    "teléfono",
    "téléphone",
)

RECOGNIZERS = (
    Recognizer(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        isnotnull,
        0.85,
        ("contact", "correo", "courriel", "email", "mail"),
        definite=True,
    ),
    Recognizer(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        _is_ip_address,
        0.6,
        ("address", "client", "host", "ip", "server"),
        definite=True,
    ),
    Recognizer(
        "card",
        r"[0-9](?:[\x20-]?[0-9]){12,}+",
        is_card_number,
        0.7,
        _CARD_CONTEXT_WORDS,
        definite=True,
    ),
    Recognizer(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        _is_phone_number,
        0.6,
        _PHONE_CONTEXT_WORDS,
        definite=True,
    ),
    Recognizer(
        "iban",
        r"(?<!\w)[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}|(?:\x20[A-Z0-9]{4}){2,7}(?:\x20[A-Z0-9]{1,3})?)(?!\w)",
        is_account_number,
        0.85,
        ("account", "bank", "compte", "cuenta", "iban", "konto"),
    ),
    # A card's primary account number next to other digits, such as its expiry date, which spoil the run as a whole.
    Recognizer(
        "pan",
        r"(?<!\w)(?:[0-9]{13,19}|[0-9]{4}(?:[\x20-][0-9]{4}){3})(?!\w)",
        is_card_number,
        0.55,
        _CARD_CONTEXT_WORDS,
    ),
    Recognizer(
        "ssn",
        r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
        _is_social_security_number,
        0.4,
        ("social security", "ssn", "taxpayer"),
    ),
    # A telephone number without its country code.
    Recognizer(
        "tel",
        r"(?<![0-9+])(?:\([0-9]{2,5}\)\x20?|[0-9]{2,5}[\x20./-])[0-9]{3,4}[\x20.-]?[0-9]{3,5}(?![0-9])",
        _is_phone_number,
        0.3,
        _PHONE_CONTEXT_WORDS,
    ),
)


def find_personal_data(
    documents: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Add `spans`: the `kind`, `start`, `end` and `score` of the personal data in `text`, in order of position.

    Positions are code points from 0, the end exclusive. Matches of one kind are leftmost and do not overlap, and
    one that fails its validator is not tried again in part. Different kinds may overlap; at the same start the
    longer span comes first, and then the earlier recognizer. A span that is not of a definite kind needs
    `min_score`, and is dropped if it lies within another.

    Null and empty texts have no spans. Every row is searched on its own, whatever its other columns hold. An input
    column named `spans` is replaced, and an empty table stays empty.
    """
    return documents.withColumn("spans", _detect_spans(tuple(recognizers), min_score))


def redact_personal_data(
    documents: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Replace each span of `find_personal_data` in `text` by its kind, such as `[EMAIL]`.

    Overlapping spans become the placeholder of the first. Texts without a span, null ones too, stay as they are,
    and so do all rows and all other columns, but for an `n_chars`, which is set to the length of a changed text.
    """
    redacted = corpus.nest_columns(
        documents,
        bind_once(_detect_spans(tuple(recognizers), min_score), _redact_spans).alias(
            "redacted"
        ),
    )
    row = col(corpus.ROW_STRUCT)
    new_text = col("redacted")
    updated = row.withField("text", coalesce(new_text, row["text"]))
    if "n_chars" in documents.columns:
        updated = updated.withField(
            "n_chars", coalesce(length(new_text), row["n_chars"])
        )
    return corpus.unnest_columns(redacted.select(updated.alias(corpus.ROW_STRUCT)))


@built_once
def _detect_spans(recognizers: tuple[Recognizer, ...], min_score: float) -> Column:
    text = corpus.get_sanitized_text()
    kinds = lit([recognizer.kind for recognizer in recognizers])
    is_definite = lit([recognizer.definite for recognizer in recognizers])

    def scored(confirmed: Column) -> Column:
        def add_scores(cut: Callable[[Column, Column], Column]) -> Column:
            return transform(
                confirmed,
                lambda span: span.withField(
                    "score", _score_span(span, cut, recognizers)
                ),
            )

        likely = F.filter(
            with_substring_slicer(text, add_scores),
            lambda span: is_definite[span["rank"]] | (span["score"] >= min_score),
        )
        return when(size(confirmed) > 0, bind_once(sort_array(likely), reported))

    def reported(spans: Column) -> Column:
        def describe(span: Column, reach: Column) -> Column:
            fields = struct(
                kinds[span["rank"]], span["start"], span["end"], span["score"]
            )
            return when(is_definite[span["rank"]] | (span["end"] > reach), fields)

        return array_compact(
            zip_with(spans, _compute_running_max_end(spans), describe)
        ).cast(_SPANS_SCHEMA)

    proposals = concat(
        *(
            _find_valid_matches(text, recognizer, rank)
            for rank, recognizer in enumerate(recognizers)
        )
    )
    return coalesce(
        when(text.rlike("[0-9@]"), bind_once(proposals, scored)),
        array().cast(_SPANS_SCHEMA),
    )


def _find_valid_matches(text: Column, recognizer: Recognizer, rank: int) -> Column:
    """The valid matches of a recognizer. Their positions are added up from the matches and the gaps between them."""

    def span(value: Column, end: Column) -> Column:
        fields = struct(end - length(value), -end, lit(rank), end)
        return when(recognizer.is_valid(value), fields.cast(_CANDIDATE_SCHEMA))

    def locate(values: Column) -> Column:
        gaps = when(
            size(values) > 0, F.slice(split(text, recognizer.pattern), 1, size(values))
        )
        ends = prefix_scan(
            zip_with(
                gaps.otherwise(values),
                values,
                lambda gap, value: length(gap) + length(value),
            )
        )
        return array_compact(zip_with(values, ends, span))

    return bind_once(regexp_extract_all(text, lit(recognizer.pattern), 0), locate)


def _score_span(
    span: Column,
    cut: Callable[[Column, Column], Column],
    recognizers: Sequence[Recognizer],
) -> Column:
    def adjusted(context: Column) -> Column:
        def shift(words: Sequence[str], amount: float) -> Column:
            return when(
                context.rlike(rf"(?iu)(?<!\p{{L}})(?:{'|'.join(words)})(?!\p{{L}})"),
                amount,
            ).otherwise(0.0)

        by_kind = [
            when(
                span["rank"] == rank,
                recognizer.score + shift(recognizer.supporting_words, SUPPORT),
            )
            for rank, recognizer in enumerate(recognizers)
        ]
        total = coalesce(*by_kind) + shift(NEGATIVE_CONTEXT_WORDS, OPPOSITION)
        return F.round(least(greatest(total, lit(0.0)), lit(1.0)), 6)

    before = cut(greatest(span["start"] - CONTEXT_BEFORE, lit(0)), span["start"])
    return bind_once(
        concat_ws(" ", before, cut(span["end"], span["end"] + CONTEXT_AFTER)), adjusted
    )


def _compute_running_max_end(spans: Column) -> Column:
    """For spans in order of their start: how far the ones before each reach, followed by how far all of them do."""
    return concat(lit([0]), prefix_scan(spans["end"], greatest))


def _redact_spans(spans: Column) -> Column:
    """The text with the spans replaced, or null if there are none."""
    text = corpus.get_sanitized_text()

    def rewrite(cut: Callable[[Column, Column], Column]) -> Column:
        def up_to(span: Column, reach: Column) -> Column:
            replaced = concat(
                cut(reach, span["start"]), lit("["), upper(span["kind"]), lit("]")
            )
            return when(span.isNull(), cut(reach, length(text))).when(
                span["start"] >= reach, replaced
            )

        return concat_ws("", zip_with(spans, _compute_running_max_end(spans), up_to))

    return when(size(spans) > 0, with_substring_slicer(text, rewrite))
