"""Format-preserving pseudonymization of PII using a keyed Feistel network.

A value that passes its format's validation is encoded as a list of symbols, each with its own radix.
Rounds alternate between shifting the even- and odd-indexed symbols by a keyed hash of the other half, as in
FFX mode (Bellare, Rogaway and Spies, 2010). The result is a permutation of the format's domain: equal values
get equal pseudonyms in every document, distinct values never collide, and no mapping table is stored.
Only built-in Spark functions are used, so there are no Python UDFs and no shuffles.
"""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date, timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_contains,
    array_join,
    array_position,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    element_at,
    explode,
    expr,
    floor,
    format_string,
    get,
    instr,
    isnotnull,
    length,
    lit,
    lpad,
    pmod,
    regexp_extract,
    regexp_extract_all,
    sha2,
    size,
    split,
    split_part,
    struct,
    transform,
    unhex,
    when,
    zip_with,
)

from citeflow.llm.columns import let, with_struct_fields

_FEISTEL_ROUNDS = 10

# Inclusive character ranges. A letter or digit is replaced by a character from the same range.
_ALPHABETS = (
    "09",
    "az",
    "AZ",
    "ßö",
    "øÿ",
    "ÀÖ",
    "ØÞ",
    "αω",
    "ая",
    "АЯ",
    "ぁゖ",
    "ァヺ",
    "一鿿",
    "가힣",
)
# In a secret, hexadecimal digits stay hexadecimal.
_SECRET_ALPHABETS = ("af", "gz", "AF", "GZ", *_ALPHABETS)

_FIRST_YEAR, _LAST_YEAR = 1900, 2099
_LEAP_DAY = 229

# Payment card issuer prefixes. A year, a month or a time before 22:00 cannot match as a card's first group.
_CARD_ISSUER_PATTERN = "2[2-7]|[3-6]"

_OCTET_PATTERN = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
_SECRET_LABEL_PATTERN = r"""(?i:token|secret|password|passwd|api[_-]?key|access[_-]?key)["']? {0,3}[=:] {0,3}["']?+"""


@dataclass(frozen=True)
class PiiScope:
    """Options that control which ambiguous matches are treated as PII.

    Attributes:
        min_secret_chars: Minimum length of a secret. Shorter values after a label such as ``password:``
            are treated as prose.
        unchecked_cards: Also replace long numbers that fail card validation, such as account numbers or
            mistyped cards. This causes false positives on ISBNs and millisecond timestamps.
    """

    min_secret_chars: int = 8
    unchecked_cards: bool = False


@dataclass(frozen=True)
class _PiiFormat:
    """A PII type with its regex and the functions that encode a match as symbols and decode it again.

    ``read`` returns an array of ``_make_symbol`` structs, or null if the match fails validation.
    """

    kind: str
    pattern: str
    read: Callable[[Column], Column]
    write: Callable[[Column, Column], Column]


def _make_symbol(value: Column, radix: Column | int) -> Column:
    return struct(
        value.cast("long").alias("value"), lit(radix).cast("long").alias("radix")
    )


def _split_characters(text: Column) -> Column:
    return regexp_extract_all(text, lit("(?s)."), 0)


def _extract_digits(text: Column) -> Column:
    return transform(
        regexp_extract_all(text, lit(r"\d"), 0), lambda digit: digit.cast("long")
    )


def _replace_matches(text: Column, pattern: str, replacements: Column) -> Column:
    """Replace each match of ``pattern`` with the corresponding element of ``replacements``."""
    segments = zip_with(
        split(text, pattern),
        replacements,
        lambda segment, replacement: concat_ws("", segment, replacement.cast("string")),
    )
    return array_join(segments, "")


def _build_alphanumeric_format(
    kind: str, pattern: str, prefix: str, suffix: str, alphabets: tuple[str, ...]
) -> _PiiFormat:
    """Build a format that replaces each letter and digit outside the ``prefix`` and ``suffix`` patterns."""

    def extract_group(value: Column, group: int) -> Column:
        return regexp_extract(value, rf"(?s)^({prefix})(.*?)({suffix})\z", group)

    def map_characters(
        value: Column, func: Callable[[Column, Column, Column, Column], Column]
    ) -> Column:
        def map_character(character: Column, index: Column) -> Column:
            code_point = F.ascii(character)
            char_range = get(
                F.filter(
                    _alphabet_ranges(alphabets),
                    lambda bounds: code_point.between(bounds[0], bounds[1]),
                ),
                0,
            )
            return let(
                coalesce(char_range, array(code_point, code_point)),
                lambda bounds: func(
                    character, index, bounds[0], bounds[1] - bounds[0] + 1
                ),
            )

        return transform(_split_characters(extract_group(value, 2)), map_character)

    def encode(value: Column) -> Column:
        return map_characters(
            value,
            lambda character, _, range_start, radix: _make_symbol(
                F.ascii(character) - range_start, radix
            ),
        )

    def decode(value: Column, symbols: Column) -> Column:
        def replace_character(
            character: Column, index: Column, range_start: Column, radix: Column
        ) -> Column:
            utf16_bytes = unhex(lpad(F.hex(range_start + symbols[index]), 4, "0"))
            return when(radix > 1, F.decode(utf16_bytes, "UTF-16BE")).otherwise(
                character
            )

        return concat(
            extract_group(value, 1),
            array_join(map_characters(value, replace_character), ""),
            extract_group(value, 3),
        )

    return _PiiFormat(kind, pattern, encode, decode)


def _alphabet_ranges(alphabets: tuple[str, ...]) -> Column:
    ranges_sql = ", ".join(
        f"array({ord(first)}, {ord(last)})" for first, last in alphabets
    )
    return expr(f"array({ranges_sql})")


def _encode_phone(value: Column) -> Column:
    """Encode the last ten digits, so a number gets the same pseudonym regardless of formatting."""
    return let(
        _extract_digits(value),
        lambda digits: transform(
            _last_digits(digits, 10), lambda digit: _make_symbol(digit, 10)
        ),
    )


def _decode_phone(value: Column, symbols: Column) -> Column:
    def replace_digits(digits: Column) -> Column:
        return _replace_matches(
            value,
            r"\d",
            concat(F.slice(digits, 1, size(digits) - size(symbols)), symbols),
        )

    return let(_extract_digits(value), replace_digits)


def _last_digits(digits: Column, max_digits: int) -> Column:
    """Return up to ``max_digits`` trailing digits, excluding a shorter number's first digit (country code)."""
    count = when(size(digits) >= max_digits, max_digits).otherwise(size(digits) - 1)
    return F.slice(digits, size(digits) - count + 1, count)


def _luhn_sum(digits: Column) -> Column:
    weighted = transform(
        F.reverse(digits),
        lambda digit, index: when(index % 2 == 0, digit).otherwise(
            2 * digit - when(digit > 4, 9).otherwise(0)
        ),
    )
    return aggregate(weighted, lit(0).cast("long"), lambda acc, x: acc + x)


def _build_card_format(pattern: str, skip_luhn_check: bool) -> _PiiFormat:
    """Build the card format, preserving the Luhn remainder and the first digit (two digits if it is a 2)."""

    def prefix_length(digits: Column) -> Column:
        return when(digits[0] == 2, 2).otherwise(1)

    def encode_digits(digits: Column) -> Column:
        is_valid = _luhn_sum(digits) % 10 == 0
        middle_digits = F.slice(
            digits, prefix_length(digits) + 1, size(digits) - prefix_length(digits) - 1
        )
        return when(
            is_valid | lit(skip_luhn_check),
            transform(middle_digits, lambda digit: _make_symbol(digit, 10)),
        )

    def decode(value: Column, symbols: Column) -> Column:
        payload = concat(
            let(
                _extract_digits(value),
                lambda digits: F.slice(digits, 1, prefix_length(digits)),
            ),
            symbols,
        )
        check_digit = pmod(
            _luhn_sum(_extract_digits(value))
            - _luhn_sum(array_append(payload, lit(0).cast("long"))),
            lit(10),
        )
        return _replace_matches(value, r"\d", array_append(payload, check_digit))

    return _PiiFormat(
        "card",
        pattern,
        lambda value: let(_extract_digits(value), encode_digits),
        decode,
    )


def _encode_ssn(value: Column) -> Column:
    area, group, serial = (
        split_part(value, lit("-"), lit(part_num)).cast("int") for part_num in (1, 2, 3)
    )
    return array(
        _make_symbol(area - when(area > 666, 2).otherwise(1), 898),
        _make_symbol(group - 1, 99),
        _make_symbol(serial - 1, 9999),
    )


def _decode_ssn(_: Column, symbols: Column) -> Column:
    area = symbols[0] + when(symbols[0] >= 665, 2).otherwise(1)
    return format_string("%03d-%02d-%04d", area, symbols[1] + 1, symbols[2] + 1)


def _lowest_octet(octet: Column) -> Column:
    return lit([0, 10, 100])[length(octet) - 1]


def _encode_ipv4(value: Column) -> Column:
    """Encode each octet within the range of values with the same digit count, to preserve length."""
    return transform(
        split(value, r"\."),
        lambda octet: _make_symbol(
            octet.cast("int") - _lowest_octet(octet),
            lit([10, 90, 156])[length(octet) - 1],
        ),
    )


def _decode_ipv4(value: Column, symbols: Column) -> Column:
    return array_join(
        zip_with(
            split(value, r"\."),
            symbols,
            lambda octet, symbol: (symbol + _lowest_octet(octet)).cast("string"),
        ),
        ".",
    )


def _day_groups() -> Column:
    """Return the days of the year as 100 * month + day, in groups that are interchangeable in every date format.

    Within a group, the month and day each have a fixed digit count, and either all days or none could be
    mistaken for a month. A pseudonym therefore has the same length and field order as the original date.
    """
    groups: dict[tuple, list[str]] = {}
    for day in (date(2000, 1, 1) + timedelta(offset) for offset in range(366)):
        month_day = 100 * day.month + day.day
        groups.setdefault(
            (day.month > 9, day.day > 9, day.day > 12, month_day == _LEAP_DAY), []
        ).append(str(month_day))
    return expr(
        "array("
        + ", ".join(f"array({', '.join(month_days)})" for month_days in groups.values())
        + ")"
    )


def _apply_to_parsed_date(value: Column, func: Callable[[Column], Column]) -> Column:
    """Parse a date and apply ``func`` to a struct of ``order``, ``year``, ``day``, ``group`` and ``years``.

    ``day`` is 100 * month + day, ``group`` is its day group, and ``years`` lists the years in which it occurs.
    ``order`` is the order of the year, month and day fields. Dates with slashes are month-first where possible.
    """

    def parse_fields(parts: Column) -> Column:
        is_month_first = value.contains("/") & (parts[0] <= 12)
        order = (
            when(value.contains("-"), "ymd")
            .when(is_month_first, "mdy")
            .otherwise("dmy")
        )
        year, month, day = (element_at(parts, instr(order, field)) for field in "ymd")
        return struct(
            order.alias("order"), year.alias("year"), (100 * month + day).alias("day")
        )

    def add_candidates(parsed: Column) -> Column:
        group = get(
            F.filter(_day_groups(), lambda days: array_contains(days, parsed["day"])), 0
        )
        years = when(
            parsed["day"] == _LEAP_DAY,
            expr(f"sequence({_FIRST_YEAR + 4}, {_LAST_YEAR}, 4)"),
        ).otherwise(expr(f"sequence({_FIRST_YEAR}, {_LAST_YEAR})"))
        return parsed.withField("group", group).withField("years", years)

    return let(
        let(let(split(value, r"\D").cast("array<int>"), parse_fields), add_candidates),
        func,
    )


def _year_radix(parsed: Column) -> Column:
    """Return the radix of the low-order year symbol.

    The year is split into two symbols (7 * 7 leap years or 10 * 20 years), because February 29 is alone in
    its day group and has no other symbol that can vary.
    """
    return when(parsed["day"] == _LEAP_DAY, 7).otherwise(20)


def _encode_date(value: Column) -> Column:
    def to_symbols(parsed: Column) -> Column:
        year_index = array_position(parsed["years"], parsed["year"]) - 1
        day_index = array_position(parsed["group"], parsed["day"]) - 1
        radix = _year_radix(parsed)
        year_symbols = _make_symbol(
            floor(year_index / radix), size(parsed["years"]) / radix
        ), _make_symbol(year_index % radix, radix)
        return when(
            (year_index >= 0) & (day_index >= 0),
            array(*year_symbols, _make_symbol(day_index, size(parsed["group"]))),
        )

    return _apply_to_parsed_date(value, to_symbols)


def _decode_date(value: Column, symbols: Column) -> Column:
    def to_date_parts(parsed: Column) -> Column:
        year = parsed["years"][
            (symbols[0] * _year_radix(parsed) + symbols[1]).cast("int")
        ]
        month_day = parsed["group"][symbols[2].cast("int")]

        def format_part(old_part: Column, field: Column) -> Column:
            new_part = (
                when(field == "y", year)
                .when(field == "m", floor(month_day / 100))
                .otherwise(month_day % 100)
            )
            return lpad(new_part.cast("string"), length(old_part), "0")

        return zip_with(split(value, r"\D"), split(parsed["order"], ""), format_part)

    return _replace_matches(value, r"\d+", _apply_to_parsed_date(value, to_date_parts))


def _build_standalone_pattern(*variants: tuple[str, str]) -> str:
    """Build a regex that matches any variant, unless one of its separators joins it to a digit on either side."""
    return "|".join(
        rf"(?<!\d[{separators}])(?:{pattern})(?![{separators}]\d)"
        for pattern, separators in variants
    )


def _build_formats(scope: PiiScope) -> tuple[list[_PiiFormat], list[_PiiFormat]]:
    """Return the alphanumeric formats and the numeric formats, each in order of precedence."""
    email = (
        r"(?<![\p{L}\d._%+-])[\p{L}\d._%+-]++@(?:[\p{L}\d-]{1,63}\.){1,8}\p{L}{2,24}"
    )
    min_chars = max(scope.min_secret_chars, 1)
    quoted = (rf"(?<={quote})[^{quote}\n]{{{min_chars},}}+{quote}" for quote in "\"'")
    secret = rf"""{_SECRET_LABEL_PATTERN}(?:{'|'.join(quoted)}|[^\s"']{{{min_chars - 1},}}[\p{{L}}\d]|[^\s"']{{{min_chars},}}+)"""
    card = _build_standalone_pattern(
        (r"\d{13,19}|\d{4}(?: \d{4}){3}|\d{4} \d{6} \d{4,5}", "."),
        (r"\d{4}(?:-\d{4}){3}|\d{4}-\d{6}-\d{4,5}", "-."),
    )
    north_american = (
        r"(?:\+\d{1,3}[ .-]?|1[ .-])?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}"
    )
    phone = _build_standalone_pattern(
        (north_american + r"|\+\d{1,3}(?:[ .-]?\d){7,12}", "-.")
    )
    ssn = _build_standalone_pattern(
        (r"(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}", "-.")
    )
    ipv4 = _build_standalone_pattern(
        (rf"{_OCTET_PATTERN}(?:\.{_OCTET_PATTERN}){{3}}", ".")
    )
    date_pattern = _build_standalone_pattern(
        (r"\d{4}-\d\d-\d\d", "-"),
        (r"\d\d?/\d\d?/\d{4}", "/"),
        (r"\d\d?\.\d\d?\.\d{4}", "."),
    )
    alphanumeric_formats = [
        _build_alphanumeric_format(
            "secret", secret, _SECRET_LABEL_PATTERN, "", _SECRET_ALPHABETS
        ),
        _build_alphanumeric_format("email", email, "", r"\.\p{L}+", _ALPHABETS),
    ]
    numeric_formats = [
        _build_card_format(
            card if scope.unchecked_cards else f"(?={_CARD_ISSUER_PATTERN})(?:{card})",
            scope.unchecked_cards,
        ),
        _PiiFormat("phone", phone, _encode_phone, _decode_phone),
        _PiiFormat("ssn", ssn, _encode_ssn, _decode_ssn),
        _PiiFormat("ipv4", ipv4, _encode_ipv4, _decode_ipv4),
        _PiiFormat("date", date_pattern, _encode_date, _decode_date),
    ]
    return alphanumeric_formats, numeric_formats


def pseudonymize(
    documents: DataFrame,
    key: str,
    text: str = "text",
    *,
    scope: PiiScope = PiiScope(),
    reverse: bool = False,
) -> DataFrame:
    """Replace PII in the text column with pseudonyms and add a ``findings`` array column.

    Each finding has a ``kind`` and the ``pseudonym`` written to the text. The supported kinds are:

    - ``card``: 13 to 19 digits that begin with 22 to 27 or 3 to 6 and pass the Luhn check, as does the pseudonym;
    - ``phone``: North American formats, and international formats with a leading ``+``;
    - ``ssn``: US Social Security numbers in the issued ranges;
    - ``ipv4``: four octets from 0 to 255;
    - ``date``: valid dates from 1900 to 2099, as yyyy-MM-dd, d.M.yyyy, M/d/yyyy or, as a fallback, d/M/yyyy. The
      pseudonym still reveals whether the month is above 9, the day is above 9 or 12, or the date is a leap day;
    - ``email``: the whole address except its top-level domain;
    - ``secret``: the whole value of a token, key, secret or password, up to whitespace or its closing quote.

    Punctuation, letter case and length are preserved, and all other text is unchanged. Anyone with the ``key``
    can restore the original using ``reverse`` and the same scope. The key appears in the query plan, so
    restrict access to Spark event logs.

    Null and empty texts are returned unchanged with no findings. Long texts are not truncated.
    Duplicate rows are preserved, an existing ``findings`` column is overwritten, and empty input
    returns an empty DataFrame.
    """
    if not key:
        raise ValueError("The key must not be empty")
    alphanumeric_formats, numeric_formats = _build_formats(scope)
    formats = alphanumeric_formats + numeric_formats
    numeric_pattern = "|".join(fmt.pattern for fmt in numeric_formats)
    # Numbers must not be part of a word, but allow a "T" and a time directly after a date (ISO 8601).
    bounded_numeric_pattern = rf"(?=[\d(+])(?<![\p{{L}}\d])(?:{numeric_pattern})(?:(?![\p{{L}}\d])|(?=T\d\d:))"
    pattern = "|".join(
        [*(fmt.pattern for fmt in alphanumeric_formats), bounded_numeric_pattern]
    )

    def apply_pseudonyms(findings: Column) -> Column:
        replaced = _replace_matches(
            col(text),
            pattern,
            transform(findings, lambda finding: finding["pseudonym"]),
        )
        return struct(
            when(size(findings) > 0, replaced).otherwise(col(text)).alias(text),
            F.filter(findings, lambda finding: isnotnull(finding["kind"])).alias(
                "findings"
            ),
        )

    # Prefilter: every format contains one of these characters, and this check is far cheaper than the full regex.
    candidates = regexp_extract_all(
        when(col(text).rlike("[0-9@=:]"), col(text)).otherwise(""), lit(pattern), 0
    )
    findings = transform(
        candidates, lambda value: _pseudonymize_match(value, formats, key, reverse)
    )
    # Exploding a one-element array stops Spark from inlining this into a downstream Python UDF, which it fails to plan.
    return with_struct_fields(
        documents, explode(array(let(findings, apply_pseudonyms)))
    )


def _pseudonymize_match(
    value: Column, formats: list[_PiiFormat], key: str, reverse: bool
) -> Column:
    """Return the kind and pseudonym of a match, or a null kind and the original value if it is invalid."""

    def case_when(cases: list[tuple[Column, Column]]) -> Column:
        return reduce(lambda acc, case: acc.when(*case), cases[1:], when(*cases[0]))

    def pseudonymize_as(format_index: Column) -> Column:
        def dispatch(func: Callable[[_PiiFormat], Column]) -> Column:
            return case_when(
                [(format_index == i, func(fmt)) for i, fmt in enumerate(formats)]
            )

        def build_finding(symbols: Column) -> Column:
            kind = lit([fmt.kind for fmt in formats])[format_index]
            permuted = _feistel_permute(
                symbols, concat_ws(" ", lit(key), kind), reverse
            )
            pseudonym = let(
                permuted, lambda values: dispatch(lambda fmt: fmt.write(value, values))
            )
            is_valid = isnotnull(symbols)
            return struct(
                when(is_valid, kind).alias("kind"),
                when(is_valid, pseudonym).otherwise(value).alias("pseudonym"),
            )

        return let(dispatch(lambda fmt: fmt.read(value)), build_finding)

    format_cases = [
        (value.rlike(rf"^(?:{fmt.pattern})\z"), lit(i)) for i, fmt in enumerate(formats)
    ]
    return let(case_when(format_cases), pseudonymize_as)


def _feistel_permute(symbols: Column, key: Column, reverse: bool) -> Column:
    """Return the permuted symbol values. Each round shifts alternate symbols by a keyed hash of the rest."""
    radices = transform(symbols, lambda symbol: symbol["radix"])
    rounds = list(range(_FEISTEL_ROUNDS))[:: -1 if reverse else 1]

    def apply_round(values: Column, round_index: Column) -> Column:
        fixed_half = F.filter(values, lambda _, index: index % 2 != round_index % 2)
        message = concat_ws(
            "|",
            key,
            round_index.cast("string"),
            radices.cast("string"),
            fixed_half.cast("string"),
        )

        def shift_symbol(digest: Column, current: Column, index: Column) -> Column:
            offset = conv(
                sha2(concat(digest, index.cast("string")), 256).substr(1, 15), 16, 10
            ).cast("long")
            shifted = pmod(
                current - offset if reverse else current + offset,
                symbols[index]["radix"],
            )
            return when(index % 2 == round_index % 2, shifted).otherwise(current)

        return let(
            sha2(message, 256),
            lambda digest: transform(
                values, lambda current, index: shift_symbol(digest, current, index)
            ),
        )

    return aggregate(
        lit(rounds), transform(symbols, lambda symbol: symbol["value"]), apply_round
    )
