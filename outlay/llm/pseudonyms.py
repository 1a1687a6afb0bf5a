"""Format-preserving pseudonymization of personally identifiable information (PII).

Each valid value is ranked among all valid values of its format, and the rank is encrypted with a
keyed Feistel permutation. Pseudonyms therefore preserve length and validity, are consistent across
documents, never collide, and can be reversed with the key. No lookup table or shuffle is needed.

Dates and other small domains can be inferred from enough known value-pseudonym pairs: this is
pseudonymization, not anonymization.
"""

import re
from collections.abc import Callable, Collection, Sequence
from math import prod
from string import ascii_lowercase, digits

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from outlay.llm.feistel import FeistelCipher
from outlay.llm.tasks import with_computed_columns
from outlay.llm.written_dates import DATE_PATTERN, permute_date

# Country codes by IBAN length.
IBAN_COUNTRIES = {
    15: "NO",
    16: "BE",
    18: "DK FI FO GL NL",
    19: "MK SI",
    20: "AT BA EE KZ LT LU",
    21: "CH HR LI LV",
    22: "BG BH DE GB GE IE ME RS",
    23: "AE GI IL",
    24: "AD CZ ES MD PK RO SA SE SK TN",
    25: "PT",
    26: "IS TR",
    27: "FR GR IT MC SM",
    28: "AL AZ CY HU LB PL",
    29: "BR EG QA UA",
    30: "JO KW MU",
    31: "MT",
}

# Regex for each PII kind. Patterns check format only, so a pseudonym matches at the same position
# as its original. If several kinds match at one position, the first listed takes precedence.
PII_PATTERNS = {
    "email": r"[\w.%+-]{1,64}@(?:[A-Za-z\d-]{1,63}\.){1,8}[A-Za-z]{2,24}",
    "iban": "|".join(
        rf"(?:{countries.replace(' ', '|')})\d\d(?: ?[A-Z\d]){{{length - 4}}}"
        for length, countries in IBAN_COUNTRIES.items()
    ),
    "card": r"(?<!\d\.)(?:\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5})",
    "ssn": r"\d{3}-\d\d-\d{4}",
    "date": DATE_PATTERN,
    "ipv4": r"(?<!\d\.)\d{1,3}(?:\.\d{1,3}){3}(?!\.\d)",
}
# International numbers vary in length, so after ten digits the match stops where other PII starts.
PII_PATTERNS["phone"] = (
    r"(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[.-]\d{4}"
    r"|\+\d{1,3}[ -]?\(\d{1,4}\)(?:[ -]?\d){6,10}"
    rf"|\+\d(?:[ -]?\d){{7,9}}(?:(?:-| (?!{'|'.join(PII_PATTERNS.values())}))?\d){{0,5}}"
)
_ANY_PII_PATTERN = "|".join(
    f"(?P<{kind}>{pattern})" for kind, pattern in PII_PATTERNS.items()
)
# The first lookahead is only an optimization: it skips words not followed by a digit or "@".
_PII_REGEX = re.compile(
    rf"(?<!\w)(?=[A-Za-z_.%+(-]{{0,64}}+ ?[\d@])(?:{_ANY_PII_PATTERN})(?=T\d\d:|\W|$)",
    re.ASCII,
)
_OCTETS_BY_LENGTH = {1: range(10), 2: range(10, 100), 3: range(100, 256)}
_SSN_FIELDS = (
    [area for area in range(1, 900) if area != 666],
    range(1, 100),
    range(1, 10_000),
)
_SPAN_TYPE = pa.struct(
    [("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]
)


def pseudonymize(
    docs_df: DataFrame, key: bytes, kinds: Collection[str] = tuple(PII_PATTERNS)
) -> DataFrame:
    """Pseudonymize ``text`` and add ``pii`` spans (kind, start, end) with code point offsets.

    Invalid values, such as 31 February, are left unchanged. Null text stays null and has no spans.
    Rows are processed independently and all other columns pass through, except that an existing
    ``pii`` column is overwritten.
    """
    return _rewrite_documents(docs_df, FeistelCipher(key), kinds)


def depseudonymize(
    docs_df: DataFrame, key: bytes, kinds: Collection[str] = tuple(PII_PATTERNS)
) -> DataFrame:
    """Reverse ``pseudonymize``, given the same key and kinds."""
    return _rewrite_documents(docs_df, FeistelCipher(key, inverse=True), kinds)


def _rewrite_documents(
    docs_df: DataFrame, cipher: FeistelCipher, kinds: Collection[str]
) -> DataFrame:
    if unknown_kinds := set(kinds) - set(PII_PATTERNS):
        raise ValueError(f"Unknown kinds of personal data: {sorted(unknown_kinds)}")

    def rewrite_batch(texts: pa.Array) -> list[pa.Array]:
        candidate_mask = pc.match_substring_regex(texts, "[0-9@]").to_pylist()
        rewritten, spans = zip(
            *(
                rewrite(text, cipher, kinds) if is_candidate else (text, [])
                for text, is_candidate in zip(texts.to_pylist(), candidate_mask)
            )
        )
        return [pa.array(rewritten, pa.string()), pa.array(spans, pa.list_(_SPAN_TYPE))]

    schema = "text string, pii array<struct<kind: string, start: bigint, end: bigint>>"
    return with_computed_columns(
        docs_df, F.make_valid_utf8(F.col("text").cast("string")), rewrite_batch, schema
    )


def rewrite(
    text: str, cipher: FeistelCipher, kinds: Collection[str] = tuple(PII_PATTERNS)
) -> tuple[str, list[tuple[str, int, int]]]:
    """Return the text with valid PII values permuted, along with their (kind, start, end) spans."""
    spans = []

    def replace_match(match: re.Match) -> str:
        kind = match.lastgroup
        pseudonym = _PERMUTATIONS[kind](match[0], cipher) if kind in kinds else None
        if pseudonym is None:
            return match[0]
        spans.append((kind, *match.span()))
        return pseudonym

    return _PII_REGEX.sub(replace_match, text), spans


def _permute_fields(
    fields: Sequence, domains: Sequence[Sequence], cipher: FeistelCipher, tweak: str
) -> list | None:
    """Permute the fields as one mixed-radix integer, or return None if any is out of its domain."""
    if not all(value in domain for value, domain in zip(fields, domains)):
        return None
    rank = 0
    for value, domain in zip(fields, domains):
        rank = rank * len(domain) + domain.index(value)
    rank = cipher.derange(rank, prod(map(len, domains)), tweak)
    permuted = []
    for domain in reversed(domains):
        rank, index = divmod(rank, len(domain))
        permuted.append(domain[index])
    return permuted[::-1]


def _permute_characters(value: str, cipher: FeistelCipher, tweak: str) -> str:
    """Map digits to digits and letters to letters.

    Case and punctuation are preserved and do not affect the permutation.
    """
    alphanumerics = [char for char in value.lower() if char.isalnum()]
    domains = [digits if char.isdigit() else ascii_lowercase for char in alphanumerics]
    return _apply_original_format(
        value, "".join(_permute_fields(alphanumerics, domains, cipher, tweak))
    )


def _apply_original_format(value: str, characters: str) -> str:
    replacements = iter(characters)
    substituted = (next(replacements) if old.isalnum() else old for old in value)
    return "".join(
        new.upper() if old.isupper() else new for old, new in zip(value, substituted)
    )


def _permute_email(value: str, cipher: FeistelCipher) -> str:
    """Permute an email address, preserving the top-level domain and mapping hosts consistently."""
    local_part, _, domain = value.partition("@")
    host, _, tld = domain.rpartition(".")
    local_part = _permute_characters(local_part, cipher, "mailbox")
    return f"{local_part}@{_permute_characters(host, cipher, 'host')}.{tld}"


def iban_remainder(iban: str) -> int:
    """Return the mod-97 checksum, which is 1 for a valid IBAN."""
    rotated = (iban[4:] + iban[:4]).replace(" ", "")
    return int("".join(str(int(char, 36)) for char in rotated)) % 97


def _permute_iban(value: str, cipher: FeistelCipher) -> str | None:
    """Permute an IBAN, preserving the country code and recomputing the check digits."""
    if iban_remainder(value) != 1 or not "02" <= value[2:4] <= "98":
        return None
    country = value[:2]
    account = _permute_characters(value[4:], cipher, f"iban {value[:2]}")
    return f"{country}{98 - iban_remainder(f'{country}00{account}'):02d}{account}"


def luhn_remainder(number: str) -> int:
    """Return the Luhn checksum, which is 0 for a valid card number."""
    reversed_digits = [int(digit) for digit in reversed(number) if digit.isdigit()]
    return (
        sum(reversed_digits[::2])
        + sum(sum(divmod(2 * d, 10)) for d in reversed_digits[1::2])
    ) % 10


def _permute_card(value: str, cipher: FeistelCipher) -> str | None:
    """Permute a card number, preserving the leading network digit and the Luhn remainder.

    A 16-digit number that fails the Luhn check is treated as a mistyped card, since it could still
    leak the real number. It is permuted among numbers with the same remainder.
    """
    remainder = luhn_remainder(value)
    if remainder and sum(map(str.isdigit, value)) != 16:
        return None
    payload = value[0] + _permute_characters(value[1:-1], cipher, f"card {value[0]}")
    return f"{payload}{(remainder - luhn_remainder(f'{payload}0')) % 10}"


def _permute_ssn(value: str, cipher: FeistelCipher) -> str | None:
    fields = _permute_fields(
        list(map(int, value.split("-"))), _SSN_FIELDS, cipher, "ssn"
    )
    return fields and "{:03d}-{:02d}-{:04d}".format(*fields)


def _permute_formatted_date(value: str, cipher: FeistelCipher) -> str | None:
    characters = permute_date(value, cipher)
    return characters and _apply_original_format(value, characters)


def _permute_ipv4(value: str, cipher: FeistelCipher) -> str | None:
    """Permute an IPv4 address, preserving the number of digits in each octet."""
    octets = value.split(".")
    domains = [_OCTETS_BY_LENGTH[len(octet)] for octet in octets]
    fields = _permute_fields(list(map(int, octets)), domains, cipher, "ipv4")
    return fields and ".".join(map(str, fields))


def _permute_phone(value: str, cipher: FeistelCipher) -> str:
    """Permute all but the country code, so a number maps consistently with or without one."""
    country_code = re.match(r"\+\d{1,3}(?=\D)|\+\d|", value)[0]
    return country_code + _permute_characters(
        value[len(country_code) :], cipher, "phone"
    )


_PERMUTATIONS: dict[str, Callable[[str, FeistelCipher], str | None]] = {
    "email": _permute_email,
    "iban": _permute_iban,
    "card": _permute_card,
    "ssn": _permute_ssn,
    "date": _permute_formatted_date,
    "ipv4": _permute_ipv4,
    "phone": _permute_phone,
}
