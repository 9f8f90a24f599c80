"""Replace personal numbers and dates by pseudonyms of the same format, in built-in functions.

A validated value is read as a list of symbols, each with its own radix: a phone number as decimal
digits, an address as four bytes, a date as year and day. A Feistel network whose round function
is keyed SHA-512 permutes that list, and the format writes it back in the layout it found. Equal
values thus get equal pseudonyms in all documents and different values different ones, with no
table of values and no shuffle. Whoever has the key can undo it.
"""

import hashlib
import string
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfline.llm.columns import let, running, text_or_empty, with_struct_fields

FEISTEL_ROUNDS = 10

FIRST_YEAR, LAST_YEAR = 1900, 2099

_EMAIL_ALPHABETS = (
    string.digits,
    *(
        cased
        for letters in (string.ascii_lowercase, "абвгдеёжзийклмнопрстуфхцчшщъыьэюя")
        for cased in (letters, letters.upper())
    ),
)
_HEX_ALPHABETS = (string.digits, "abcdef", "ABCDEF")


@dataclass(frozen=True)
class PiiFormat:
    """A kind of value. ``pattern`` finds candidates, and must see a pseudonym as it saw the value.

    ``read`` gives a candidate's symbols as at most 64 (value, radix) structs, or null if it is not
    valid. ``write`` takes the candidate and the permuted values, and gives the pseudonym.
    """

    name: str
    pattern: str
    read: Callable[[Column], Column]
    write: Callable[[Column, Column], Column]


def _symbol(value: Column, radix: Column | int) -> Column:
    return F.struct(value.cast("int").alias("value"), F.lit(radix).alias("radix"))


def _extract_numbers(text: Column, pattern: str = "[0-9]") -> Column:
    return F.regexp_extract_all(text, F.lit(pattern), 0).cast("array<int>")


def _decimal_symbols(digits: Column) -> Column:
    return F.transform(digits, lambda digit: _symbol(digit, 10))


def _replace_matches(text: Column, pattern: str, values: Column) -> Column:
    """``text`` with the matches of ``pattern`` replaced by ``values``, one by one."""
    parts = F.zip_with(
        F.split(text, pattern), values, lambda gap, new: F.concat_ws("", gap, new)
    )
    return F.concat_ws("", parts)


def _luhn_sum(digits: Column) -> Column:
    """Luhn's sum modulo 10, for ``digits`` that are listed from the right."""
    weighted = F.transform(
        digits,
        lambda digit, place: F.when(
            (place % 2 == 1) & (digit < 9), 2 * digit % 9
        ).otherwise(digit),
    )
    return F.aggregate(weighted, F.lit(0), lambda total, term: total + term) % 10


def _parse_card(card: Column) -> Column:
    digits = F.reverse(_extract_numbers(card))
    free = F.filter(digits, lambda _, place: place % 4 > 0)
    return F.when(_luhn_sum(digits) == 0, _decimal_symbols(free))


def _format_card(card: Column, free: Column) -> Column:
    """Every four digits keep their Luhn sum, so the number stays valid.

    So does any other reading of them along with a neighbour, such as a year, or stays invalid.
    """
    digits = F.reverse(_extract_numbers(card))

    def group(number: Column) -> Column:
        own = F.slice(free, 3 * number + 1, 3)
        due = _luhn_sum(F.slice(digits, 4 * number + 1, 4)) - _luhn_sum(
            F.array_prepend(own, 0)
        )
        return F.array_prepend(own, F.pmod(due, 10))

    groups = F.transform(
        F.sequence(F.lit(0), F.shiftright(F.size(digits) - 1, 2)), group
    )
    return _replace_matches(card, "[0-9]", F.reverse(F.flatten(groups)))


def _split_phone(phone: Column) -> tuple[Column, Column]:
    """The country code, which stays, and the national number."""
    parts = r"^(\+[17]|\+[0-9]{2,3}(?![0-9])|\+[0-9]{2})?(.*)"
    return F.regexp_extract(phone, parts, 1), F.regexp_extract(phone, parts, 2)


def _format_phone(phone: Column, digits: Column) -> Column:
    country, national = _split_phone(phone)
    return F.concat(country, _replace_matches(national, "[0-9]", digits))


def _parse_ssn(number: Column) -> Column:
    """No part is zero, and the area is neither 666 nor above 899."""
    area, group, serial = (
        _extract_numbers(number, "[0-9]+")[part] for part in range(3)
    )
    valid = area.between(1, 899) & (area != 666) & (group > 0) & (serial > 0)
    rank = area - 1 - (area > 666).cast("int")
    symbols = F.array(
        _symbol(rank, 898), _symbol(serial - 1, 9999), _symbol(group - 1, 99)
    )
    return F.when(valid, symbols)


def _format_ssn(_: Column, values: Column) -> Column:
    area = values[0] + 1 + (values[0] >= 665).cast("int")
    return F.format_string("%03d-%02d-%04d", area, values[2] + 1, values[1] + 1)


def _parse_ip_address(address: Column) -> Column:
    parts = _extract_numbers(address, "[0-9]+")
    return F.when(
        F.array_max(parts) < 256, F.transform(parts, lambda part: _symbol(part, 256))
    )


def _day_equivalence_classes() -> Column:
    """The days of a year as 100 * month + day, in lists of those that every layout shows alike.

    They agree in the digits of month and day, and in whether the day could be taken for a month.
    """
    lists = {"leap day": [229]}
    for day in (date(2001, 1, 1) + timedelta(number) for number in range(365)):
        look = day.month > 9, day.day > 9, day.day > 12
        lists.setdefault(look, []).append(100 * day.month + day.day)
    return F.from_json(F.lit(str(list(lists.values()))), "array<array<int>>")


def _build_date_format(pattern: str, order: str) -> PiiFormat:
    """A date with year, month and day in this ``order``; a month above 12 is taken for the day."""

    def parsed(numbers: Column) -> Column:
        year, month, day = (numbers[order.index(field)] for field in "ymd")
        is_swapped = (month > 12) & F.lit(order[-1] == "y")
        own = F.when(is_swapped, 100 * day + month).otherwise(100 * month + day)
        days = F.get(
            F.filter(
                _day_equivalence_classes(), lambda days: F.array_contains(days, own)
            ),
            0,
        )
        step = F.when(own == 229, 4).otherwise(1)
        # The first year is no leap year.
        years = F.sequence(
            FIRST_YEAR + F.when(own == 229, 4).otherwise(0), F.lit(LAST_YEAR), step
        )
        fields = {
            "year": year,
            "years": years,
            "day": own,
            "days": days,
            "is_swapped": is_swapped,
        }
        return F.struct(*(value.alias(name) for name, value in fields.items()))

    def symbols(when: Column) -> Column:
        choices = ((when[name], when[f"{name}s"]) for name in ("year", "day"))
        ranks = [
            _symbol(F.array_position(among, own) - 1, F.size(among))
            for own, among in choices
        ]
        return F.when(
            (ranks[0]["value"] >= 0) & when["days"].isNotNull(), F.array(*ranks)
        )

    def write(text: Column, values: Column) -> Column:
        def numbers(when: Column) -> Column:
            own = when["days"][values[1]]
            is_swapped = when["is_swapped"]
            month, day = F.floor(own / 100), own % 100
            fields = {
                "y": when["years"][values[0]],
                "m": F.when(is_swapped, day).otherwise(month),
                "d": F.when(is_swapped, month).otherwise(day),
            }
            return F.array(*(fields[field].cast("string") for field in order))

        old = F.regexp_extract_all(text, F.lit("[0-9]+"), 0)
        new = let(let(_extract_numbers(text, "[0-9]+"), parsed), numbers)
        padded = F.zip_with(
            old, new, lambda old, new: F.lpad(new, F.length(old), F.lit("0"))
        )
        return _replace_matches(text, "[0-9]+", padded)

    return PiiFormat(
        "date",
        pattern,
        lambda text: let(let(_extract_numbers(text, "[0-9]+"), parsed), symbols),
        write,
    )


def _build_alphabet_format(
    name: str, pattern: str, alphabets: Sequence[str]
) -> PiiFormat:
    """Each character before any ``@`` moves within its alphabet; one outside them all stays."""

    def alphabet(character: Column) -> Column:
        own = (
            F.when(F.lit(letters).contains(character), letters) for letters in alphabets
        )
        return F.coalesce(*own, character)

    def characters(text: Column) -> Column:
        return F.split(F.substring_index(text, "@", 1), "")

    def read(text: Column) -> Column:
        return F.transform(
            characters(text),
            lambda old: _symbol(
                F.position(old, alphabet(old)) - 1, F.length(alphabet(old))
            ),
        )

    def write(text: Column, values: Column) -> Column:
        choices = F.transform(characters(text), alphabet)
        new = F.zip_with(
            choices, values, lambda letters, n: F.substring(letters, n + 1, 1)
        )
        return F.concat_ws("", new, F.regexp_extract(text, "@.*", 0))

    return PiiFormat(name, pattern, read, write)


CARD = PiiFormat(
    "card",
    r"[0-9]{13,19}|[0-9]{4}(?:[ -][0-9]{4}){3}|[0-9]{4}[ -][0-9]{6}[ -][0-9]{5}",
    _parse_card,
    _format_card,
)
PHONE = PiiFormat(
    "phone",
    r"(?:\+[0-9]{1,3}[ .-]?)?(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{2}-?[0-9]{2}"
    r"|\+[0-9]{1,3}[ -]?[0-9]{2,4}[ -]?[0-9]{3,4}[ -]?[0-9]{3,4}",
    lambda phone: _decimal_symbols(_extract_numbers(_split_phone(phone)[1])),
    _format_phone,
)
SSN = PiiFormat("ssn", r"[0-9]{3}-[0-9]{2}-[0-9]{4}", _parse_ssn, _format_ssn)
IP_ADDRESS = PiiFormat(
    "ip",
    r"(?<![0-9]\.)(?:(?:0|[1-9][0-9]{0,2})\.){3}(?:0|[1-9][0-9]{0,2})(?!\.[0-9])",
    _parse_ip_address,
    lambda _, parts: F.concat_ws(".", parts),
)
DATES = (
    _build_date_format(
        r"[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}|[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}", "ymd"
    ),
    _build_date_format(
        r"[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{4}|[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}", "dmy"
    ),
    _build_date_format(r"[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}", "mdy"),
)
EMAIL = _build_alphabet_format(
    "email",
    r"(?:[A-Za-z0-9]|(?<!\p{L})\p{L})[\p{L}0-9._%+-]{0,63}+@[\p{L}0-9.-]{1,253}\.\p{L}{2,63}",
    _EMAIL_ALPHABETS,
)
HEX_KEY = _build_alphabet_format("key", r"[0-9A-Fa-f]{32,64}", _HEX_ALPHABETS)

FORMATS = (EMAIL, HEX_KEY, CARD, PHONE, SSN, IP_ADDRESS, *DATES)


def pseudonymize(
    docs: DataFrame, key: str, formats: Sequence[PiiFormat] = FORMATS
) -> DataFrame:
    """``docs`` with every value of the ``formats`` in the whole ``text`` replaced under ``key``.

    The added column ``pseudonyms`` lists each replacement as (kind, pseudonym), in text order.
    A value keeps its pseudonym in any layout: with or without spaces, in either case, or as
    another way to write the day. Where valid values overlap, the first is taken. What is not valid
    stays, such as 30 February, a day outside 1900 to 2099, a byte over 255 or a number that fails
    the Luhn check. As in any permutation, a value may be its own pseudonym, as rarely as its format
    has values.

    Not covered are names, postal addresses, dates with month names or two-digit years, and letters
    other than A to Z and the Russian ones. Mail domains and country codes stay. So that it can be
    found again, a pseudonym also shows the Luhn sum of every four digits of a card, whether a
    date's month is above 9, and whether its day is above 9 or 12.

    A null text stays null and an empty one empty, with no pseudonyms. A text of any length is read
    whole. Ids are not looked at, so repeated rows get the same result. The query plan shows a
    digest that is as good as the key.
    """
    return _replace_values(docs, key, formats, backwards=False)


def restore(
    docs: DataFrame, key: str, formats: Sequence[PiiFormat] = FORMATS
) -> DataFrame:
    """Undo ``pseudonymize``, given the same ``key`` and ``formats``."""
    return _replace_values(docs, key, formats, backwards=True).drop("pseudonyms")


def feistel_permute(symbols: Column, key: Column, backwards: bool = False) -> Column:
    """The values of at most 64 (value, radix) ``symbols``, permuted under ``key``.

    The halves are the even and the odd places. In turn, a digest of the key and one half is added
    to the other, 16 bits to each symbol, modulo its radix.
    """

    def step(values: Column, turn: Column) -> Column:
        resting = F.filter(values, lambda _, place: (place + turn) % 2 == 1)
        message = F.concat_ws(",", key, turn, symbols["radix"], resting)

        def shifted(digest: Column, value: Column, place: Column) -> Column:
            pad = F.conv(
                F.substring(digest, 4 * F.shiftright(place, 1) + 1, 4), 16, 10
            ).cast("int")
            moved = F.pmod(
                value - pad if backwards else value + pad, symbols[place]["radix"]
            )
            return F.when((place + turn) % 2 == 0, moved).otherwise(value)

        return let(
            F.sha2(message, 512),
            lambda digest: F.transform(
                values, lambda value, place: shifted(digest, value, place)
            ),
        )

    turns = list(range(FEISTEL_ROUNDS))
    start = symbols["value"].cast("array<int>")
    return F.aggregate(F.lit(turns[::-1] if backwards else turns), start, step)


def _replace_values(
    docs: DataFrame, key: str, formats: Sequence[PiiFormat], backwards: bool
) -> DataFrame:
    if not key:
        raise ValueError("the key must not be empty")
    secret = hashlib.sha256(key.encode()).hexdigest()
    choices = "|".join(form.pattern for form in formats)
    # A lookahead, so that a candidate which proves invalid hides none that begins inside it.
    start = f"(?<![A-Za-z0-9])(?=({choices})(?:(?![A-Za-z0-9])|(?=T[0-9]{{2}}:)))"

    def by_format(number: Column, part: Callable[[PiiFormat], Column]) -> Column:
        return F.coalesce(
            *(F.when(number == n, part(form)) for n, form in enumerate(formats))
        )

    def validated(value: Column) -> Column:
        def read(number: Column) -> Column:
            symbols = by_format(number, lambda form: form.read(value))
            return F.struct(
                value.alias("value"), number.alias("number"), symbols.alias("symbols")
            )

        fits = (
            F.when(value.rlike(f"^(?:{form.pattern})$"), n)
            for n, form in enumerate(formats)
        )
        return let(F.coalesce(*fits), read)

    def replaced(found: Column) -> Column:
        def written(values: Column) -> Column:
            return by_format(
                found["number"], lambda form: form.write(found["value"], values)
            )

        kind = by_format(found["number"], lambda form: F.lit(form.name))
        new = let(
            feistel_permute(found["symbols"], F.concat(F.lit(secret), kind), backwards),
            written,
        )
        return F.when(
            found.isNotNull(), F.struct(kind.alias("kind"), new.alias("pseudonym"))
        )

    def rewritten(candidates: Column, pieces: Column, starts: Column) -> Column:
        def result(new: Column) -> Column:
            text = F.substr(
                _splice_replacements(pieces, starts, candidates["value"], new), F.lit(2)
            )
            listed = F.filter(new, lambda entry: entry.isNotNull())
            return F.struct(text.alias("text"), listed.alias("pseudonyms"))

        return let(
            F.transform(_resolve_overlapping_matches(candidates, starts), replaced),
            result,
        )

    def outcome(candidates: Column) -> Column:
        # With a space before the text, piece n + 1 always begins with candidate n.
        changed = let(
            F.split(F.concat(F.lit(" "), text_or_empty()), start),
            lambda pieces: let(
                running(F.transform(pieces, F.length)),
                lambda starts: rewritten(candidates, pieces, starts),
            ),
        )
        unchanged = F.struct("text", F.array().alias("pseudonyms"))
        return F.when(F.size(candidates) > 0, changed).otherwise(unchanged)

    values = F.regexp_extract_all(text_or_empty(), F.lit(start), 1)
    return with_struct_fields(docs, let(F.transform(values, validated), outcome))


def _resolve_overlapping_matches(candidates: Column, starts: Column) -> Column:
    """The ``candidates``, with null for the invalid ones and those inside one that is taken."""

    def step(state: Column, place: Column) -> Column:
        found = candidates[place]
        is_inside = starts[place] < state["end"]
        passed_over = state.withField("inside", F.array_append(state["inside"], place))
        taken = state.withField("end", starts[place] + F.length(found["value"]))
        return F.when(is_inside, passed_over).otherwise(taken)

    def contenders(ends: Column) -> Column:
        # One that lies wholly within an earlier valid one, as in a dotted address, needs no turn.
        places = F.sequence(F.lit(0), F.size(candidates) - 1)
        return F.filter(places, lambda n: ends[n] > F.zeroifnull(F.get(ends, n - 1)))

    def chosen(places: Column) -> Column:
        none = F.array().cast("array<int>")
        before = F.struct(F.lit(0).cast("long").alias("end"), none.alias("inside"))
        return F.array_except(places, F.aggregate(places, before, step)["inside"])

    def spread(places: Column) -> Column:
        def with_gap(place: Column, n: Column) -> Column:
            gap = place - F.coalesce(F.get(places, n - 1), F.lit(-1)) - 1
            return F.concat(
                F.array_repeat(F.lit(None), gap), F.array(candidates[place])
            )

        return F.flatten(F.transform(places, with_gap))

    def end(found: Column, place: Column) -> Column:
        return F.when(
            found["symbols"].isNotNull(), starts[place] + F.length(found["value"])
        )

    reached = running(F.transform(candidates, end), F.greatest)
    return let(let(let(reached, contenders), chosen), spread)


def _splice_replacements(
    pieces: Column, starts: Column, values: Column, new: Column
) -> Column:
    """The ``pieces`` in a row, with each of the ``values`` that has a ``new`` one replaced."""

    def end(value: Column, place: Column) -> Column:
        return F.when(F.get(new, place).isNotNull(), starts[place] + F.length(value))

    def joined(covered: Column) -> Column:
        def rewritten(piece: Column, n: Column) -> Column:
            skip = F.greatest(
                F.get(covered, n - 1) - F.get(starts, n - 1), F.lit(0)
            ).cast("int")
            return F.concat_ws(
                "", F.get(new, n - 1)["pseudonym"], F.substr(piece, skip + 1)
            )

        return F.array_join(F.transform(pieces, rewritten), "")

    return let(running(F.transform(values, end), F.greatest), joined)
