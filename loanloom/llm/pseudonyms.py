"""Replace personal data by pseudonyms of the same format.

A validated value is taken apart into symbols, each with its own range, and a keyed Feistel network
permutes them. Equal values therefore get equal pseudonyms in all documents and runs, different values of
a format never collide, and the key's holder can reverse the mapping. No table of values is kept, nothing
is shuffled, and only built-in functions are used.

The network is not a certified cipher, and a format with few values, such as a date, can be guessed from
its frequencies. The key is a literal in the query plan, so guard plans and event logs as you guard the key.
"""

import datetime
import string
from collections.abc import Callable, Collection
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanloom.llm.expressions import find_all, let, replace_all
from loanloom.llm.frames import stash_columns, restore_columns

ROUNDS = 10
# Dates are permuted among the 256 * 256 days from this one, which reach into 2079.
FIRST_DAY = datetime.date(1900, 1, 1)
# A character of a mailbox name stays within its alphabet.
ALPHABETS = (string.digits, string.ascii_lowercase, "àáâãäåæçèéêëìíîïðñòóôõöøùúûüýþ")


@dataclass(frozen=True)
class FeistelCipher:
    """A keyed permutation of symbol arrays, or with `inverse` the one that undoes it."""

    key: str
    inverse: bool = False

    def permute(self, symbols: Column, radices: Column, tweak: str) -> Column:
        """Map symbols, each below its radix, to others. Even and odd places take turns in shifting each other."""

        def shift_half(state: Column, turn: Column) -> Column:
            others = F.filter(state, lambda _, place: place % 2 != turn % 2).cast(
                "string"
            )
            context = F.sha2(
                F.concat_ws(
                    "|", F.lit(self.key), F.lit(tweak), turn, F.size(state), others
                ),
                256,
            )

            def shifted(symbol: Column, place: Column, seed: Column) -> Column:
                amount = F.conv(
                    F.left(F.sha2(F.concat_ws("|", seed, place), 256), F.lit(12)),
                    16,
                    10,
                ).cast("bigint")
                moved = F.pmod(
                    symbol - amount if self.inverse else symbol + amount, radices[place]
                ).cast("int")
                return F.when(place % 2 == turn % 2, moved).otherwise(symbol)

            return let(
                context,
                lambda seed: F.transform(
                    state, lambda symbol, place: shifted(symbol, place, seed)
                ),
            )

        turns = sorted(range(ROUNDS), reverse=self.inverse)
        return F.aggregate(F.lit(turns), symbols.cast("array<int>"), shift_half)

    def permute_digits(self, digits: Column, keep: Column, tweak: str) -> Column:
        """Permute all but the first `keep` of an array of decimal digits."""
        rest = F.slice(digits, keep + 1, F.size(digits))
        return F.concat(
            F.slice(digits, 1, keep),
            self.permute(rest, F.array_repeat(F.lit(10), F.size(digits)), tweak),
        )


def _extract_digits(value: Column) -> Column:
    return find_all(value, r"\d").cast("array<int>")


def _replace_digits(value: Column, digits: Column) -> Column:
    return let(digits.cast("array<string>"), lambda new: replace_all(value, r"\d", new))


def _luhn_digit(payload: Column) -> Column:
    """The check digit that completes the digits of a card number."""
    terms = F.transform(
        F.reverse(payload),
        lambda d, i: F.when(i % 2 == 0, 2 * d + (d > 4).cast("int")).otherwise(d),
    )
    return F.pmod(
        -F.aggregate(terms, F.lit(0), lambda total, term: total + term), F.lit(10)
    )


def _pseudonymise_card(value: Column, cipher: FeistelCipher) -> Column:
    """Keeps the first digit, which names the network, and ends in a new check digit."""

    def replaced(digits: Column) -> Column:
        payload = F.slice(digits, 1, F.size(digits) - 1)
        moved = cipher.permute_digits(payload, F.lit(1), "card")
        new = let(moved, lambda bound: F.array_append(bound, _luhn_digit(bound)))
        valid = digits[0].between(2, 6) & (
            F.element_at(digits, -1) == _luhn_digit(payload)
        )
        return F.when(valid, _replace_digits(value, new))

    return let(_extract_digits(value), replaced)


def _pseudonymise_phone(value: Column, cipher: FeistelCipher) -> Column:
    """Permutes the last ten digits at most, so a number stays linked with and without its country code."""

    def replaced(digits: Column) -> Column:
        keep = F.greatest(F.size(digits) - 10, value.startswith("+").cast("int"))
        return F.when(
            F.size(digits).between(8, 15),
            _replace_digits(value, cipher.permute_digits(digits, keep, "phone")),
        )

    return let(_extract_digits(value), replaced)


def _pseudonymise_ssn(value: Column, cipher: FeistelCipher) -> Column:
    """Areas run from 001 to 899 without 666; neither group nor serial is zero."""
    area, group, serial = (F.split(value, "-")[i].cast("int") for i in range(3))
    symbols = F.array(area - 1 - (area > 666).cast("int"), group - 1, serial - 1)
    new = let(
        cipher.permute(symbols, F.lit([898, 99, 9999]), "ssn"),
        lambda s: F.format_string(
            "%03d-%02d-%04d", s[0] + 1 + (s[0] >= 665).cast("int"), s[1] + 1, s[2] + 1
        ),
    )
    return F.when(
        area.between(1, 899) & (area != 666) & (group > 0) & (serial > 0), new
    )


def _pseudonymise_ip_address(value: Column, cipher: FeistelCipher) -> Column:
    """Each octet keeps its number of digits."""
    octets = F.split(value, r"\.")
    lowest = F.transform(
        octets, lambda octet: F.element_at(F.lit([0, 10, 100]), F.length(octet))
    )
    radices = F.transform(
        octets, lambda octet: F.element_at(F.lit([10, 90, 156]), F.length(octet))
    )
    moved = cipher.permute(
        F.zip_with(octets, lowest, lambda octet, low: octet.cast("int") - low),
        radices,
        "ip",
    )
    return F.array_join(
        F.zip_with(moved, lowest, lambda symbol, low: (symbol + low).cast("string")),
        ".",
    )


def _pseudonymise_date(value: Column, cipher: FeistelCipher) -> Column:
    """A day has one pseudonym, whether it is written 2001-02-03, 02/03/2001 or 03.02.2001."""
    iso = F.regexp_replace(
        F.regexp_replace(value, r"(..)/(..)/(.*)", "$3-$1-$2"),
        r"(..)\.(..)\.(.*)",
        "$3-$2-$1",
    )

    def written(day: Column) -> Column:
        return (
            F.when(
                value.contains("/"),
                F.regexp_replace(day, r"(.*)-(..)-(..)", "$2/$3/$1"),
            )
            .when(
                value.contains("."),
                F.regexp_replace(day, r"(.*)-(..)-(..)", "$3.$2.$1"),
            )
            .otherwise(day)
        )

    def replaced(number: Column) -> Column:
        moved = cipher.permute(
            F.array(F.shiftright(number, 8), number % 256), F.lit([256, 256]), "date"
        )
        day = let(
            moved,
            lambda symbols: F.date_add(
                F.lit(FIRST_DAY), symbols[0] * 256 + symbols[1]
            ).cast("string"),
        )
        return F.when(number.between(0, 256 * 256 - 1), let(day, written))

    return let(F.datediff(iso.try_cast("date"), F.lit(FIRST_DAY)), replaced)


def _pseudonymise_email(value: Column, cipher: FeistelCipher) -> Column:
    """Permutes the letters and digits of the mailbox name. Case, punctuation and the domain stay."""

    def alphabet_of(character: Column) -> Column:
        both_cases = F.lit([*ALPHABETS, *(alphabet.upper() for alphabet in ALPHABETS)])
        return F.coalesce(
            F.get(
                F.filter(both_cases, lambda alphabet: alphabet.contains(character)), 0
            ),
            character,
        )

    characters = find_all(F.substring_index(value, "@", 1), ".")

    def replaced(alphabets: Column) -> Column:
        symbols = F.zip_with(
            characters,
            alphabets,
            lambda character, alphabet: F.position(character, alphabet) - 1,
        )
        radices = F.transform(alphabets, lambda alphabet: F.length(alphabet))
        moved = let(radices, lambda bound: cipher.permute(symbols, bound, "email"))
        return F.array_join(
            F.zip_with(
                moved, alphabets, lambda s, alphabet: alphabet.substr(s + 1, F.lit(1))
            ),
            "",
        )

    return F.concat_ws(
        "@",
        let(F.transform(characters, alphabet_of), replaced),
        F.substring_index(value, "@", -1),
    )


@dataclass(frozen=True)
class PiiFormat:
    """What a kind of value looks like, and its pseudonym: null if the value turns out not to be valid."""

    pattern: str
    pseudonym: Callable[[Column, FeistelCipher], Column]


_OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
_MAILBOX = r"[\p{L}\d._%+-]"
_EMAIL = PiiFormat(
    rf"(?<!{_MAILBOX}){_MAILBOX}{{1,64}}+@[\p{{L}}\d-]++(?:\.[\p{{L}}\d-]++){{1,8}}",
    _pseudonymise_email,
)
_NUMERIC_FORMATS = {
    "ip": PiiFormat(rf"{_OCTET}(?:\.{_OCTET}){{3}}", _pseudonymise_ip_address),
    "card": PiiFormat(
        r"\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5}", _pseudonymise_card
    ),
    "date": PiiFormat(
        r"\d{4}-\d\d-\d\d|\d\d/\d\d/\d{4}|\d\d\.\d\d\.\d{4}", _pseudonymise_date
    ),
    "ssn": PiiFormat(r"\d{3}-\d\d-\d{4}", _pseudonymise_ssn),
    "phone": PiiFormat(
        r"(?:\+1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[.-]\d{4}|\+\d{1,3}(?: ?\(\d{1,4}\))?(?:[ .-]?\d){6,12}",
        _pseudonymise_phone,
    ),
}
PII_FORMATS = {"email": _EMAIL, **_NUMERIC_FORMATS}
# A number stands alone: it is no part of a word, a longer number or a decimal fraction. A time may follow a date.
_ANY_NUMBER = "|".join(number.pattern for number in _NUMERIC_FORMATS.values())
_PII_CANDIDATE_PATTERN = rf"{_EMAIL.pattern}|(?=[\d+(])(?<!\w)(?<!\d\.)(?:{_ANY_NUMBER})(?:(?!\w|\.\d)|(?=T\d\d:))"


def pseudonymise_text(
    text: Column,
    key: str,
    kinds: Collection[str] = tuple(PII_FORMATS),
    inverse: bool = False,
) -> Column:
    """A struct of the `pseudonymised` text and the kind of each value `replaced`; see `pseudonymise`."""
    if not key or not kinds or not set(kinds) <= PII_FORMATS.keys():
        raise ValueError(
            f"a key and some of the kinds {', '.join(PII_FORMATS)} are needed"
        )
    cipher = FeistelCipher(key, inverse)

    def judged(value: Column) -> Column:
        options = (
            F.when(
                value.rlike(f"^(?:{PII_FORMATS[kind].pattern})$"),
                F.struct(
                    F.lit(kind).alias("kind"),
                    PII_FORMATS[kind].pseudonym(value, cipher).alias("pseudonym"),
                ),
            )
            for kind in kinds
        )
        return F.struct(value.alias("old"), F.coalesce(*options).alias("new"))

    def rewritten(found: Column) -> Column:
        pseudonyms = F.transform(
            found, lambda value: F.coalesce(value["new"]["pseudonym"], value["old"])
        )
        valid = F.filter(found["new"], lambda new: new["pseudonym"].isNotNull())
        new_text = replace_all(text, _PII_CANDIDATE_PATTERN, pseudonyms)
        return F.struct(
            new_text.alias("pseudonymised"), valid["kind"].alias("replaced")
        )

    # Every format has a digit or an at sign, which are much cheaper to look for.
    values = F.when(
        text.rlike(r"[\d@]"), find_all(text, _PII_CANDIDATE_PATTERN)
    ).otherwise(F.array())
    return let(F.transform(values, judged), rewritten)


def pseudonymise(
    docs: DataFrame,
    key: str,
    text: str = "text",
    kinds: Collection[str] = tuple(PII_FORMATS),
    inverse: bool = False,
) -> DataFrame:
    """Add `pseudonymised`, the text with its personal data replaced, and `replaced`, the kind of each value in turn.

    The text keeps its length, and whatever is not a valid value of the chosen `kinds` stays as it is. With
    `inverse` and the same key, pseudonyms turn back into the values.

    A null text stays null and an empty one empty, with nothing replaced. Long texts are treated whole.
    Repeated rows get the same result, an empty table gives an empty one, and input columns named like
    the two outputs are replaced.
    """
    rows = stash_columns(
        docs, result=pseudonymise_text(F.col(text), key, kinds, inverse)
    ).select("*", "result.*")
    return restore_columns(rows, docs, "pseudonymised", "replaced")
