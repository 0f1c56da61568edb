"""PII detection using only built-in Spark SQL functions.

A regex finds candidate spans, a validator accepts or rejects each one, and nearby context words
raise or lower its score. The patterns match only from the start of a character run and do not
backtrack into it, so matching stays linear even if the text is one very long word or number.
"""

import operator
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    concat,
    concat_ws,
    conv,
    element_at,
    forall,
    format_string,
    get,
    greatest,
    isnotnull,
    least,
    left,
    lit,
    log2,
    regexp_extract_all,
    regexp_replace,
    replace,
    reverse,
    right,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    translate,
    upper,
    when,
    zeroifnull,
)

from fitloom.functions.columns import named
from fitloom.llm.batches import text_or_empty

CONTEXT_CHARS = 40
POSITIVE_CONTEXT_BONUS = 0.35
NEGATIVE_CONTEXT_PENALTY = 0.2

_SPANS_TYPE = "array<struct<start:int,rank:int,end:int,kind:string,score:double>>"

# Country codes by IBAN length, from the ISO 13616 registry.
_IBAN_COUNTRIES = {
    15: "NO",
    16: "BE",
    18: "DK FI FK FO GL NL SD",
    19: "MK SI",
    20: "AT BA EE KZ LT LU MN XK",
    21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ OM SO TL",
    24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "LY PT ST",
    26: "IS TR",
    27: "BI DJ FR GR IT MC MR SM",
    28: "AL AZ BY CY DO GT HN HU LB NI PL SV",
    29: "BR EG PS QA UA",
    30: "JO KW MU YE",
    31: "MT SC",
    32: "LC",
    33: "RU",
}


def _digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def passes_luhn(value: Column) -> Column:
    """Return whether the digits of a value pass the Luhn checksum."""

    def luhn_term(digit: Column, index: Column) -> Column:
        doubled = translate(digit, "0123456789", "0246813579")
        return when(index % 2 == 1, doubled).otherwise(digit).try_cast("int")

    terms = transform(split(reverse(_digits(value)), ""), luhn_term)
    return aggregate(terms, lit(0), lambda acc, term: acc + term) % 10 == 0


def passes_mod_97(value: Column) -> Column:
    """Return whether an IBAN has 15 to 34 characters and passes the ISO 13616 mod-97 check."""

    def update_remainder(remainder: Column, character: Column) -> Column:
        number = conv(character, 36, 10).try_cast("int")
        return (remainder * when(number < 10, 10).otherwise(100) + number) % 97

    compact = replace(value, lit(" "))
    rotated = concat(substr(compact, lit(5)), left(compact, lit(4)))
    remainder = aggregate(split(rotated, ""), lit(0), update_remainder)
    return F.length(compact).between(15, 34) & (remainder == 1)


def _iban_pattern() -> str:
    """Build an IBAN regex that stops at the country's length, even if an amount or BIC follows."""
    country_patterns = [
        f"(?<=(?:{'|'.join(countries.split())})..)(?: ?[A-Z0-9]){{{length - 4}}}"
        for length, countries in _IBAN_COUNTRIES.items()
    ]
    fallback = "(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?"
    return rf"[A-Z](?<![A-Za-z0-9].)[A-Z][0-9]{{2}}(?:{'|'.join([*country_patterns, fallback])})\b"


def _has_valid_octets(value: Column) -> Column:
    return forall(split(value, r"\."), lambda octet: octet.try_cast("int") <= 255)


def _has_phone_length(value: Column) -> Column:
    return F.length(_digits(value)).between(10, 15)


def _is_issuable_ssn(value: Column) -> Column:
    return ~value.rlike("^(000|666|9)|-00-|0000$")


def _is_calendar_date(value: Column) -> Column:
    return value.try_cast("date").isNotNull()


@dataclass(frozen=True)
class Recogniser:
    """Detection rule for one kind of PII.

    ``pattern`` matches leftmost, non-overlapping candidate spans, and those that fail the
    ``confirm`` validator are dropped. ``score`` is the base score of a valid span. A nearby word
    from ``support`` raises it, and one from ``doubt`` lowers it. ``needs`` is a cheap prefilter
    regex that must match every text containing such a span.
    """

    kind: str
    pattern: str
    score: float
    confirm: Callable[[Column], Column] = isnotnull
    support: Sequence[str] = ()
    doubt: Sequence[str] = ()
    needs: str = "[0-9]"


# These base scores stay above the default threshold even with negative context.
BASE_RECOGNISERS = (
    Recogniser(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        score=0.85,
        support=("email", "mail", "contact", "courriel", "correo"),
        doubt=("sample", "placeholder", "clone", "ssh"),
        needs="@",
    ),
    Recogniser(
        "ip",
        r"[0-9](?<![0-9]{2})[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++",
        score=0.75,
        confirm=_has_valid_octets,
        support=("ip", "address", "host", "client", "login"),
        doubt=("version", "release", "build", "section"),
    ),
    Recogniser(
        "card",
        r"[0-9](?<![0-9]{2})(?<![0-9][ -][0-9])(?:[ -]?[0-9]){13,18}+(?![ -]?[0-9])",
        score=0.8,
        confirm=passes_luhn,
        support=("card", "credit", "debit", "payment", "karte", "carte", "tarjeta"),
        doubt=("order", "tracking", "serial", "isbn"),
    ),
    Recogniser(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        score=0.75,
        confirm=_has_phone_length,
        support=(
            "phone",
            "tel",
            "call",
            "mobile",
            "fax",
            "telefon",
            "téléphone",
            "teléfono",
        ),
        doubt=("sum", "total", "offset"),
    ),
)

# A valid IBAN meets the default threshold on its own; the other kinds need positive context.
EXTENDED_RECOGNISERS = (
    Recogniser(
        "iban",
        _iban_pattern(),
        score=0.85,
        confirm=passes_mod_97,
        support=("iban", "account", "bank", "transfer", "konto", "compte", "cuenta"),
    ),
    Recogniser(
        "ssn",
        r"[0-9](?<![0-9-].)[0-9]{2}-[0-9]{2}-[0-9]{4}(?!-?[0-9])",
        score=0.4,
        confirm=_is_issuable_ssn,
        support=("ssn", "social security", "taxpayer"),
    ),
    Recogniser(
        "local_phone",
        r"[(0-9](?<![+(0-9].)(?<![0-9)][ .-].)[0-9]{2,4}\)?[ .-][0-9]{3,4}[ .-][0-9]{4}"
        r"(?![ .-]?[0-9])",
        score=0.3,
        confirm=_has_phone_length,
        support=BASE_RECOGNISERS[3].support,
    ),
    Recogniser(
        "birth_date",
        r"[12](?<![0-9].)[09][0-9]{2}-[01][0-9]-[0-3][0-9](?![0-9])",
        score=0.2,
        confirm=_is_calendar_date,
        support=(
            "born",
            "birth",
            "birthday",
            "dob",
            "geboren",
            "naissance",
            "nacimiento",
        ),
    ),
)


def with_pii_spans(
    documents: DataFrame,
    text: str = "text",
    recognisers: Sequence[Recogniser] = BASE_RECOGNISERS + EXTENDED_RECOGNISERS,
    min_score: float = 0.5,
    output: str = "personal_data",
) -> DataFrame:
    """Add an array column of the PII spans that score at least ``min_score``.

    A span has ``kind``, ``start``, exclusive ``end`` (both in code points) and ``score``. Spans are
    sorted by start, with ties broken by recogniser order; different kinds may overlap. Null or
    empty text yields an empty array. Rows are processed independently, so duplicates are preserved.
    """
    content = text_or_empty(text)
    # Group by prefilter so that each runs once per text. Most texts need no further matching.
    spans_by_prefilter: dict[str, list[Column]] = {}
    for rank, recogniser in enumerate(recognisers):
        spans_by_prefilter.setdefault(recogniser.needs, []).append(
            _find_candidate_spans(content, recogniser, rank)
        )
    candidates = [
        _spans_or_empty(content.rlike(prefilter), concat(*spans))
        for prefilter, spans in spans_by_prefilter.items()
    ]
    accepted = F.filter(concat(*candidates), lambda span: span["score"] >= min_score)
    fields = ("kind", "start", "end", "score")
    spans = transform(
        sort_array(accepted),
        lambda span: struct(*[span[name].alias(name) for name in fields]),
    )
    return documents.withColumn(output, spans)


def redact(
    documents: DataFrame, text: str = "text", spans: str = "personal_data"
) -> DataFrame:
    """Replace each span from ``with_pii_spans`` with a placeholder for its kind, e.g. ``<EMAIL>``.

    Overlapping spans are merged and take the kind of the first. Text without spans, including null
    or empty text, is unchanged. Span offsets still refer to the original text. Duplicate rows are
    preserved, and empty input yields empty output.
    """
    span_array = named(spans)

    # Slicing a character array is linear overall; each substring call would rescan the text.
    def replace_spans(characters: Column, running_max_ends: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            return array_join(F.slice(characters, start + 1, end - start), "")

        def redact_segment(span: Column, index: Column) -> Column:
            prev_end = zeroifnull(get(running_max_ends, index - 1))
            placeholder = format_string("<%s>", upper(span["kind"]))
            return when(
                span["start"] >= prev_end,
                concat(slice_text(prev_end, span["start"]), placeholder),
            )

        suffix = slice_text(element_at(running_max_ends, -1), size(characters))
        return concat(array_join(transform(span_array, redact_segment), ""), suffix)

    def redact_characters(characters: Column) -> Column:
        return _let(
            _prefix_scan(span_array["end"], greatest),
            lambda ends: replace_spans(characters, ends),
        )

    redacted = _let(split(text_or_empty(text), ""), redact_characters)
    return documents.withColumn(
        text, when(size(span_array) > 0, redacted).otherwise(named(text))
    )


def _spans_or_empty(condition: Column, spans: Column) -> Column:
    return when(condition, spans).otherwise(array().cast(_SPANS_TYPE))


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once however often ``body`` references it."""
    return transform(array(value), lambda bound: body(bound))[0]


def _prefix_scan(
    numbers: Column, combine: Callable[[Column, Column], Column]
) -> Column:
    """Compute prefix sums or maxima by doubling, in O(n log n); appending would take O(n^2)."""

    def scan_step(acc: Column, level: Column) -> Column:
        stride = F.pow(2, level).cast("int")
        return transform(
            acc, lambda x, index: combine(x, zeroifnull(get(acc, index - stride)))
        )

    def scan(values: Column) -> Column:
        levels = sequence(lit(0), log2(size(values)).cast("int"))
        return aggregate(levels, values, scan_step)

    return _let(numbers, scan)


def _score_span(recogniser: Recogniser, before: Column, after: Column) -> Column:
    context_chars = lit(CONTEXT_CHARS)
    context = concat_ws(" ", right(before, context_chars), left(after, context_chars))
    score = lit(recogniser.score)
    for words, adjustment in (
        (recogniser.support, POSITIVE_CONTEXT_BONUS),
        (recogniser.doubt, -NEGATIVE_CONTEXT_PENALTY),
    ):
        if words:
            alternation = "|".join(rf"\Q{word}\E" for word in words)
            has_context_word = context.rlike(
                rf"(?iu)(?<!\p{{L}})(?:{alternation})(?!\p{{L}})"
            )
            score += when(has_context_word, adjustment).otherwise(0.0)
    return F.round(least(score, lit(1.0)), 6)


def _find_candidate_spans(text: Column, recogniser: Recogniser, rank: int) -> Column:
    """Return all candidate spans for a recogniser, with a null score where validation fails.

    ``regexp_extract_all`` does not return match offsets, so they are derived from the gaps between
    matches. The gaps also provide each match's context.
    """

    def build_spans(matches: Column, gaps: Column) -> Column:
        def build_span(end: Column, index: Column) -> Column:
            score = _score_span(recogniser, gaps[index], gaps[index + 1])
            return struct(
                (end - F.length(matches[index])).alias("start"),
                lit(rank).alias("rank"),
                end.alias("end"),
                lit(recogniser.kind).alias("kind"),
                when(recogniser.confirm(matches[index]), score).alias("score"),
            )

        segment_lengths = transform(
            matches, lambda value, index: F.length(gaps[index]) + F.length(value)
        )
        return transform(_prefix_scan(segment_lengths, operator.add), build_span)

    def build_spans_if_matched(matches: Column) -> Column:
        gaps = split(text, recogniser.pattern)
        return _spans_or_empty(
            size(matches) > 0,
            _let(gaps, lambda bound_gaps: build_spans(matches, bound_gaps)),
        )

    return _let(
        regexp_extract_all(text, lit(recogniser.pattern), 0), build_spans_if_matched
    )
