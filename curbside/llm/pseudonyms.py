"""Format-preserving pseudonymization of numeric identifiers, dates and emails, without Python UDFs.

Each value that passes validation for its PII type is encoded as a mixed-radix array of symbols and
permuted by a keyed Feistel network. Pseudonyms are therefore valid values themselves, consistent
across documents and formats, collision-free, and reversible with the key.
"""

from __future__ import annotations

import datetime
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from curbside.llm.corpus import let, read_texts, unique_column_name

# Spark redacts this setting in its logs because the name contains "secret".
SECRET_CONFIG_KEY = "spark.curbside.pseudonyms.secret"
DEMO_KEY = "a public key for trials, which protects nothing"
ROUNDS = 10

# Dates from 1900 to 2099 are permuted; that range has 17 x 4297 days.
_FIRST_DAY = datetime.date(1900, 1, 1)
_DAY_RADICES = (4297, 17)

Permute = Callable[[Column, Column], Column]


@dataclass(frozen=True)
class PiiFormat:
    """A text format for one ``kind`` of PII. ``rewrite`` returns a pseudonym, or null if invalid."""

    kind: str
    pattern: str
    rewrite: Callable[[Column, Permute], Column]


def feistel(
    symbols: Column, radices: Column, key: Column, reverse: bool = False
) -> Column:
    """Apply a keyed permutation to two or more ``symbols``, where ``0 <= symbols[i] < radices[i]``.

    Even and odd positions form the two halves. Each round updates one half element-wise, adding
    SHA-256 digests of the key, round number, radices, other half and position.
    """

    def apply_rounds(bases: Column) -> Column:
        def apply_round(state: Column, round_num: Column) -> Column:
            other_half = F.filter(state, lambda _, index: index % 2 != round_num % 2)
            serialized = [
                F.array_join(part.cast("array<string>"), ",")
                for part in (bases, other_half)
            ]

            def shift_symbol(seed: Column, symbol: Column, index: Column) -> Column:
                digest = F.sha2(F.concat_ws("|", seed, index.cast("string")), 256)
                offset = F.conv(F.substring(digest, 1, 12), 16, 10).cast("long")
                shifted = F.pmod(
                    symbol - offset if reverse else symbol + offset, bases[index]
                )
                return F.when(index % 2 == round_num % 2, shifted).otherwise(symbol)

            seed = F.concat_ws("|", key, round_num.cast("string"), *serialized)
            return let(
                seed,
                lambda s: F.transform(
                    state, lambda x, index: shift_symbol(s, x, index)
                ),
            )

        rounds = sorted(range(ROUNDS), reverse=reverse)
        return F.aggregate(F.lit(rounds), symbols.cast("array<long>"), apply_round)

    return let(radices, apply_rounds)


def _replace_matches(text: Column, pattern: str, replacements: Column) -> Column:
    """Replace the matches of ``pattern`` in ``text`` with ``replacements``, in order."""
    segments = F.zip_with(
        F.split(text, pattern), replacements, lambda a, b: F.concat_ws("", a, b)
    )
    return F.array_join(segments, "")


def _extract_digits(value: Column) -> Column:
    return F.regexp_extract_all(value, F.lit(r"\d"), 0).cast("array<long>")


def _replace_digits(value: Column, digits: Column) -> Column:
    return _replace_matches(value, r"\d", digits.cast("array<string>"))


def _permute_suffix(digits: Column, prefix_length: Column, permute: Permute) -> Column:
    suffix_length = F.size(digits) - prefix_length
    suffix = permute(
        F.slice(digits, prefix_length + 1, suffix_length),
        F.array_repeat(F.lit(10), suffix_length),
    )
    return F.concat(F.slice(digits, 1, prefix_length), suffix)


def _append_luhn_digit(body: Column) -> Column:
    def weight_digit(digit: Column, index: Column) -> Column:
        return (
            F.when(index % 2 == 1, digit)
            .when(digit < 5, digit * 2)
            .otherwise(digit * 2 - 9)
        )

    terms = F.transform(F.reverse(body), weight_digit)
    total = F.aggregate(terms, F.lit(0).cast("long"), lambda acc, x: acc + x)
    return F.array_append(body, F.pmod(-total, F.lit(10)))


def _pseudonymize_card(value: Column, permute: Permute) -> Column:
    """Pseudonymize a card number, keeping the network digit and recomputing the Luhn digit."""
    digits = _extract_digits(value)
    body = F.slice(digits, 1, F.size(digits) - 1)
    new_digits = let(_permute_suffix(body, F.lit(1), permute), _append_luhn_digit)
    return F.when(
        _append_luhn_digit(body) == digits, _replace_digits(value, new_digits)
    )


def _pseudonymize_phone(value: Column, permute: Permute) -> Column:
    """Pseudonymize a phone number, preserving the leading digits of the country code.

    A North American number maps to the same digits with or without its country code.
    """
    prefix_length = (
        F.when(value.rlike(r"^\+[17]"), 1).when(value.startswith("+"), 2).otherwise(0)
    )
    return _replace_digits(
        value, _permute_suffix(_extract_digits(value), prefix_length, permute)
    )


def _pseudonymize_ssn(value: Column, permute: Permute) -> Column:
    """Pseudonymize a valid SSN: all parts are non-zero, and the area is at most 899 and not 666."""
    area, group, serial = (
        F.split(value, "-")[index].cast("long") for index in range(3)
    )
    is_valid = area.between(1, 899) & (area != 666) & (group > 0) & (serial > 0)
    symbols = F.array(area - 1 - (area > 666).cast("long"), group - 1, serial - 1)

    def format_ssn(permuted: Column) -> Column:
        new_area = permuted[0] + 1 + (permuted[0] >= 665).cast("long")
        return F.format_string(
            "%03d-%02d-%04d", new_area, permuted[1] + 1, permuted[2] + 1
        )

    return F.when(is_valid, let(permute(symbols, F.lit([898, 99, 9999])), format_ssn))


def _pseudonymize_ip_address(value: Column, permute: Permute) -> Column:
    """Pseudonymize an IPv4 address, preserving the number of digits in each octet."""
    parts = F.split(value, r"\.")
    octets = parts.cast("array<long>")
    lower_bounds = F.transform(
        parts, lambda part: F.lit([0, 10, 100])[F.length(part) - 1]
    )
    radices = F.transform(parts, lambda part: F.lit([10, 90, 156])[F.length(part) - 1])
    symbols = F.zip_with(octets, lower_bounds, lambda octet, low: octet - low)
    new_octets = F.zip_with(
        permute(symbols, radices), lower_bounds, lambda symbol, low: symbol + low
    )
    is_valid = (F.array_max(octets) <= 255) & (F.array_min(symbols) >= 0)
    return F.when(is_valid, F.array_join(new_octets.cast("array<string>"), "."))


def _pseudonymize_date(layout: str, value: Column, permute: Permute) -> Column:
    """Pseudonymize a date by permuting its day offset, so it maps consistently across formats."""
    day_offset = F.datediff(F.try_to_date(value, layout), F.lit(_FIRST_DAY))
    low_radix = _DAY_RADICES[1]
    symbols = permute(
        F.array(F.floor(day_offset / low_radix), day_offset % low_radix),
        F.lit(list(_DAY_RADICES)),
    )
    new_offset = let(
        symbols, lambda permuted: (permuted[0] * low_radix + permuted[1]).cast("int")
    )
    return F.when(
        day_offset.isNotNull(),
        F.date_format(F.date_add(F.lit(_FIRST_DAY), new_offset), layout),
    )


def _pseudonymize_email(value: Column, permute: Permute) -> Column:
    """Pseudonymize the letters and digits of the local part, preserving case and the domain."""
    local_part = F.split(value, "@")[0]
    domain = F.split(value, "@")[1]
    alnum_pattern = "[A-Za-z0-9]"
    codes = F.transform(
        F.regexp_extract_all(local_part, F.lit(alnum_pattern), 0), lambda x: F.ascii(x)
    )

    def get_ascii_base(code: Column) -> Column:
        return F.coalesce(*(F.when(code >= base, base) for base in b"aA0"))

    symbols = F.transform(codes, lambda code: code - get_ascii_base(code))
    radices = F.transform(
        codes, lambda code: F.when(code >= ord("A"), 26).otherwise(10)
    )
    new_chars = F.zip_with(
        permute(symbols, radices),
        codes,
        lambda symbol, code: F.char(symbol + get_ascii_base(code)),
    )
    return F.concat(
        _replace_matches(local_part, alnum_pattern, new_chars), F.lit("@"), domain
    )


_ISSUER_PATTERN = r"(?:2[2-7]|[3-6]\d)\d\d"
_YEAR_PATTERN = r"(?:19|20)\d\d"
_EMAIL_FORMAT = PiiFormat(
    "email", r"[\w.%+-]++@(?:[A-Za-z0-9-]++\.){1,8}[A-Za-z]{2,}+", _pseudonymize_email
)
_NUMERIC_FORMATS = (
    PiiFormat(
        "card",
        _ISSUER_PATTERN + r"(?:\d{9,15}|(?:[ -]\d{4}){3}|[ -]\d{6}[ -]\d{5})",
        _pseudonymize_card,
    ),
    PiiFormat(
        "phone",
        r"(?:\+1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[ .-]\d{4}",
        _pseudonymize_phone,
    ),
    PiiFormat(
        "phone",
        r"\+1(?:[ .-]?\d){10}|\+[2-9]\d{0,2}(?:[ -]?\d){7,12}",
        _pseudonymize_phone,
    ),
    PiiFormat("ssn", r"\d{3}-\d\d-\d{4}", _pseudonymize_ssn),
    PiiFormat(
        "ip", r"(?<!\d\.)\d{1,3}(?:\.\d{1,3}){3}(?!\.\d)", _pseudonymize_ip_address
    ),
    PiiFormat(
        "date", rf"{_YEAR_PATTERN}-\d\d-\d\d", partial(_pseudonymize_date, "yyyy-MM-dd")
    ),
    PiiFormat(
        "date", rf"\d\d/\d\d/{_YEAR_PATTERN}", partial(_pseudonymize_date, "MM/dd/yyyy")
    ),
    PiiFormat(
        "date",
        rf"\d\d\.\d\d\.{_YEAR_PATTERN}",
        partial(_pseudonymize_date, "dd.MM.yyyy"),
    ),
)
PII_FORMATS = (_EMAIL_FORMAT, *_NUMERIC_FORMATS)
PII_KINDS = tuple(dict.fromkeys(pii_format.kind for pii_format in PII_FORMATS))

# A numeric match must not be part of a longer word, but may be followed by a timestamp's "T".
_NUMERIC_PATTERN = "|".join(pii_format.pattern for pii_format in _NUMERIC_FORMATS)
_CANDIDATE_PATTERN = (
    rf"(?<![\w.%+-]){_EMAIL_FORMAT.pattern}"
    rf"|(?=[\d+(])(?<![A-Za-z0-9])(?:{_NUMERIC_PATTERN})(?=T\d\d:|[^A-Za-z0-9]|$)"
)


def pseudonymize(docs: DataFrame, key: str, reverse: bool = False) -> DataFrame:
    """Pseudonymize valid PII values in ``text``, or restore the originals if ``reverse`` is set.

    Adds the total replacement count as ``n_pii``, and per-type counts as ``n_email``, ``n_card``,
    ``n_phone``, ``n_ssn``, ``n_ip`` and ``n_date``. Text length is preserved. Matches that fail
    validation (Luhn checksum, calendar date, numeric range) are unchanged, as are null and empty
    texts. Rows are processed independently, without a shuffle. The key appears as a literal in the
    query plan; set ``spark.sql.redaction.string.regex`` to keep it out of event logs.
    """

    def build_replacement(value: Column) -> Column:
        def try_format(pii_format: PiiFormat) -> Column:
            permute = partial(
                feistel, key=F.lit(f"{key}|{pii_format.kind}"), reverse=reverse
            )
            entry = F.struct(
                F.lit(pii_format.kind).alias("kind"),
                value.alias("original"),
                pii_format.rewrite(value, permute).alias("pseudonym"),
            )
            return F.when(value.rlike(f"^(?:{pii_format.pattern})$"), entry)

        return F.coalesce(*map(try_format, PII_FORMATS))

    matches_col = unique_column_name(docs, "found")
    matches = F.col(matches_col)
    candidates = F.regexp_extract_all(
        F.coalesce("text", F.lit("")), F.lit(_CANDIDATE_PATTERN), 0
    )
    replacements = F.transform(
        matches, lambda entry: F.coalesce(entry["pseudonym"], entry["original"])
    )
    rewritten = F.when(
        F.size(matches) > 0,
        _replace_matches(F.col("text"), _CANDIDATE_PATTERN, replacements),
    )

    def count_replacements(*kinds: str) -> Column:
        valid_matches = F.filter(
            matches, lambda x: x["pseudonym"].isNotNull() & x["kind"].isin(*kinds)
        )
        return F.size(valid_matches).cast("long")

    output_columns = {
        "text": F.coalesce(rewritten, "text"),
        "n_pii": count_replacements(*PII_KINDS),
    }
    output_columns |= {f"n_{kind}": count_replacements(kind) for kind in PII_KINDS}
    with_matches = docs.withColumn(
        matches_col, F.transform(candidates, build_replacement)
    )
    return with_matches.withColumns(output_columns).drop(matches_col)


def pseudonymized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pseudonymize all documents with the key set in ``SECRET_CONFIG_KEY``, or else ``DEMO_KEY``."""
    return pseudonymize(
        read_texts(spark, data_dir), spark.conf.get(SECRET_CONFIG_KEY, DEMO_KEY)
    )
