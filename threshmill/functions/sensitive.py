"""Regex-based masking of PII and credentials, and detection of license terms."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    concat_ws,
    lit,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    size,
    split,
    transform,
    translate,
    when,
    zip_with,
)

from threshmill.functions.common import bind, true_condition_names


@dataclass(frozen=True)
class RegexMask:
    """A Java regular expression and the replacement for its matches.

    `hint` is a much cheaper prefilter regex that must occur in every match. It lets most texts
    skip the full pattern.
    """

    pattern: str
    replacement: str
    hint: str = ""

    def count(self, text: Column) -> Column:
        """Return the number of replacements that `apply` makes."""
        return when(text.rlike(self.hint), self._count(text)).otherwise(0)

    def apply(self, text: Column) -> Column:
        """Return the masked text."""
        return bind(
            text, lambda t: when(t.rlike(self.hint), self._replace(t)).otherwise(t)
        )

    def _count(self, text: Column) -> Column:
        return regexp_count(text, lit(self.pattern))

    def _replace(self, text: Column) -> Column:
        return regexp_replace(text, self.pattern, self.replacement)


class LuhnMask(RegexMask):
    """A mask for 16-digit numbers that replaces only those passing the Luhn check."""

    def _count(self, text: Column) -> Column:
        return size(F.filter(self._candidates(text), _passes_luhn))

    def _replace(self, text: Column) -> Column:
        def append_masked(segment: Column, number: Column) -> Column:
            masked = when(_passes_luhn(number), self.replacement).otherwise(number)
            return concat_ws("", segment, masked)

        segments = split(text, self.pattern)
        return array_join(zip_with(segments, self._candidates(text), append_masked), "")

    def _candidates(self, text: Column) -> Column:
        return regexp_extract_all(text, lit(self.pattern), 0)


def _passes_luhn(number: Column) -> Column:
    def luhn_term(digit: Column, position: Column) -> Column:
        doubled = translate(digit, "0123456789", "0246813579")
        return when(position % 2 == 0, doubled).otherwise(digit).cast("int")

    terms = transform(regexp_extract_all(number, lit(r"\d"), 0), luhn_term)
    return aggregate(terms, lit(0), lambda acc, x: acc + x) % 10 == 0


_LOCAL_PART = r"[A-Za-z0-9._%+-]"
_OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"

# Masks by PII type, in the order they are applied. An email match can start only at the beginning
# of a run of local-part characters or right after the previous match, which keeps matching linear
# on long unbroken strings.
PII_MASKS = {
    "email": RegexMask(
        rf"(?:\G|(?<!{_LOCAL_PART})){_LOCAL_PART}++@[A-Za-z0-9.-]+\.[A-Za-z]{{2,}}",
        "[EMAIL]",
        hint="@",
    ),
    "phone": RegexMask(
        r"(?<!\d)(?:\+1 )?(?:\(\d{3}\) |\d{3}-)\d{3}-\d{4}(?!\d)",
        "[PHONE]",
        hint=r"-\d{4}",
    ),
    "card": LuhnMask(
        r"(?<!\d)\d{4}(?:[ -]?\d{4}){3}(?!\d)", "[CARD]", hint=r"\d{4}[ -]?\d{4}"
    ),
    "ip": RegexMask(
        rf"(?<!\d)(?<!\d\.)(?:{_OCTET}\.){{3}}{_OCTET}(?!\.?\d)",
        "[IP]",
        hint=r"\.\d{1,3}\.\d",
    ),
}

# Matches a long value assigned to a credential-like key. Only the value is masked.
SECRET_MASKS = {
    "secret": RegexMask(
        r"""(?i)((?:token|secret|password|api_key)["']? *[=:] *["']?)[a-z0-9_+/-]{16,}""",
        "$1[SECRET]",
        hint=r"[=:] *+\S{16}",
    ),
}

# Maps each license tag to the phrase that identifies it.
LICENSE_PHRASES = {
    "apache": "apache license",
    "cc-by-nc": "cc by-nc",
    "gpl": "general public license",
    "mit": "mit license",
    "reserved": "all rights reserved",
}


def mask_sensitive(text: Column) -> Column:
    """Mask secrets first, then PII."""
    for mask in (*SECRET_MASKS.values(), *PII_MASKS.values()):
        text = mask.apply(text)
    return text


def license_tags(text: Column, phrases: dict[str, str] = LICENSE_PHRASES) -> Column:
    """Return the sorted license tags whose phrase occurs in the text.

    Matches are case-insensitive, may span lines and must begin at the start of a word.
    """

    def contains_phrase(phrase: str) -> Column:
        first, *rest = (rf"\Q{word}\E" for word in phrase.split())
        # Placing the lookbehind after the first word is much faster than placing it before.
        return text.rlike(r"\s+".join([f"(?i){first}(?<![a-z]{first})", *rest]))

    return true_condition_names(
        {tag: contains_phrase(phrase) for tag, phrase in phrases.items()}
    )
