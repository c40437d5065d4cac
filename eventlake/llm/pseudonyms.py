"""Format-preserving pseudonyms for personal data in texts, in DataFrame functions only.

Card numbers, telephone and social-security numbers, IP addresses, dates and e-mail names are found by
pattern, validated, and replaced by other values of the same format through a keyed Feistel
network. The replacement is a permutation: under one key, equal values get equal pseudonyms in all
documents, different values different ones, and nobody without the key can tell which was which.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROUNDS = 8

CARD = r"(?<![\d.])(?:\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5})(?!\d)"
PHONE = r"(?<![\d+])\+\d{1,3}[ .-]?(?:\(\d{1,4}\)|\d{1,4})(?:[ .-]?\d{2,4}){2,4}(?!\d)|(?<!\d)(?:\(\d{3}\) ?|\d{3}-)\d{3}-\d{4}(?!\d)"
SOCIAL = r"(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-])"
ADDRESS = r"(?<![\d.])\d{1,3}(?:\.\d{1,3}){3}(?!\.?\d)"
DATE = r"(?<![\d./-])(?:\d{4}-\d{2}-\d{2}|\d{4}/\d{2}/\d{2}|\d{2}/\d{2}/\d{4}|\d{2}\.\d{2}\.\d{4})(?![\d/-])"
EMAIL = r"(?<![\w.+-])[\w.+-]{1,64}+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"
ANY = rf"{EMAIL}|(?=[\d(+])(?:{ADDRESS}|{DATE}|{SOCIAL}|{PHONE}|{CARD})"

#: Days in the 400 years after which the calendar repeats, as a product for the two Feistel halves.
_FIRST_DAY, _DAYS = "1800-01-01", (189, 773)
#: Their months, and those of their days that come after the 12th of a month, as such a product.
_MONTHS, _LATE_DAYS = 4800, (9, 9833)


def _noise(key: str, turn: Column, other: Column) -> Column:
    """64 hexadecimal digits that depend on the key, the round and the other half."""
    return F.sha2(F.concat(F.lit(key), F.lit(":"), turn.cast("string"), F.lit(":"), other.cast("string")), 256)


def _number(digits: Column) -> Column:
    return F.conv(digits, 16, 10).cast("bigint")


def permuted_number(value: Column, sizes: tuple[int, int], key: str) -> Column:
    """A permutation of 0 .. sizes[0] * sizes[1] - 1."""
    one, two = sizes
    halves = F.struct(F.floor(value / two).cast("bigint").alias("a"), (value % two).cast("bigint").alias("b"))

    def turn(state: Column, i: Column) -> Column:
        moved = F.when(i % 2 == 1, (state["a"] + _number(F.substring(_noise(key, i, state["b"]), 1, 12))) % one)
        other = F.when(i % 2 == 0, (state["b"] + _number(F.substring(_noise(key, i, state["a"]), 1, 12))) % two)
        return F.struct(F.coalesce(moved, state["a"]).alias("a"), F.coalesce(other, state["b"]).alias("b"))

    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), halves, turn, lambda state: state["a"] * two + state["b"])


def permuted_text(text: Column, key: str) -> Column:
    """A permutation of texts that keeps every digit a digit, every a-z and A-Z a letter of its case, and the rest."""

    def shifted(half: Column, noise: Column) -> Column:
        def one(char: Column, i: Column) -> Column:
            step = _number(F.substr(noise, (i % 20) * 3 + 1, F.lit(3)))
            code = F.ascii(char)

            def within(first: str, size: int) -> Column:
                return F.char((code - ord(first) + step) % size + ord(first))

            return (
                F.when(char.between("0", "9"), within("0", 10))
                .when(char.between("a", "z"), within("a", 26))
                .when(char.between("A", "Z"), within("A", 26))
                .otherwise(char)
            )

        return F.array_join(F.transform(F.split(half, ""), one), "")

    middle = F.floor(F.length(text) / 2).cast("int")
    halves = F.struct(F.substr(text, F.lit(1), middle).alias("a"), F.substr(text, middle + 1).alias("b"))

    def turn(state: Column, i: Column) -> Column:
        return F.struct(state["b"].alias("a"), shifted(state["a"], _noise(key, i, state["b"])).alias("b"))

    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), halves, turn, lambda state: F.concat(state["a"], state["b"]))


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def _filled(template: Column, digits: Column) -> Column:
    """The template with its digits replaced one by one."""

    def one(char: Column, i: Column) -> Column:
        place = F.length(_digits(F.substr(template, F.lit(1), i + 1)))
        return F.when(char.between("0", "9"), F.substr(digits, place, F.lit(1))).otherwise(char)

    return F.array_join(F.transform(F.split(template, ""), one), "")


def _check_digit(digits: Column) -> Column:
    """The Luhn check digit that belongs after the digits."""

    def add(total: Column, i: Column) -> Column:
        digit = F.substr(digits, -i, F.lit(1)).cast("int")
        return total + F.when(i % 2 == 0, digit).otherwise(digit * 2 - F.when(digit > 4, 9).otherwise(0))

    total = F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add)
    return ((10 - total % 10) % 10).cast("string")


def card_pseudonym(match: Column, key: str) -> Column:
    """Another valid card number, or the match itself if its check digit is wrong."""

    def other(number: Column) -> Column:
        body = permuted_text(F.substr(number, F.lit(1), F.length(number) - 1), key + "card")
        return F.concat(body, _check_digit(body))

    return _with(_digits(match), lambda number: F.when(F.call_function("luhn_check", number), _filled(match, _with(number, other))).otherwise(match))


def _with(value: Column, use) -> Column:
    """use(value), with the value computed once."""
    return F.element_at(F.transform(F.array(value), use), 1)


def number_pseudonym(match: Column, key: str) -> Column:
    """Other digits in the same places; the country code after a plus sign stays."""
    code = F.regexp_extract(match, r"^(\+\d{1,3}(?=[ .(-])|\+\d)?", 0)
    rest = F.substr(match, F.length(code) + 1)
    return F.concat(code, _filled(rest, _with(_digits(rest), lambda digits: permuted_text(digits, key + "number"))))


def address_pseudonym(match: Column, key: str) -> Column:
    """Another IPv4 address, or the match itself if a part is above 255."""
    parts = F.transform(F.split(match, r"\."), lambda part: part.cast("bigint"))
    value = F.aggregate(parts, F.lit(0).cast("bigint"), lambda total, part: total * 256 + part)

    def written(number: Column) -> Column:
        return F.concat_ws(".", *(F.shiftright(number, 8 * k).bitwiseAND(255).cast("string") for k in (3, 2, 1, 0)))

    return F.when(F.forall(parts, lambda part: part < 256), _with(permuted_number(value, (65536, 65536), key + "address"), written)).otherwise(match)


def _late_days_before(month: Column) -> Column:
    """How many days from the 13th of their month on lie before a month, counted from the first one."""
    return F.datediff(F.add_months(F.lit(_FIRST_DAY).cast("date"), month), F.lit(_FIRST_DAY).cast("date")) - 12 * month


def permuted_late_day(day: Column, key: str) -> Column:
    """A permutation of the dates from the 13th to the end of their months."""
    month = (F.year(day) - F.year(F.lit(_FIRST_DAY).cast("date"))) * 12 + F.month(day) - 1

    def date_of(number: Column) -> Column:
        near = F.floor(number * _MONTHS / (_LATE_DAYS[0] * _LATE_DAYS[1])).cast("int")
        months = F.filter(F.array(near - 1, near, near + 1), lambda m: (m >= 0) & (_late_days_before(m) <= number))
        return _with(F.array_max(months), lambda m: F.date_add(F.add_months(F.lit(_FIRST_DAY).cast("date"), m), (number - _late_days_before(m) + 12).cast("int")))

    return _with(permuted_number(_late_days_before(month) + F.dayofmonth(day) - 13, _LATE_DAYS, key), date_of)


def _slashed_date_pseudonym(match: Column, key: str) -> Column:
    """Another date like 12/31/1999 or 31/12/1999, which are one set of texts.

    If both numbers can be the month, they stay so in the pseudonym; else the one that is the day stays the day.
    """
    one, two, year = (F.substr(match, F.lit(at), F.lit(size)).cast("int") for at, size in ((1, 2), (4, 2), (7, 4)))
    first_year = int(_FIRST_DAY[:4])

    def written(number: Column) -> Column:
        return F.format_string("%02d/%02d/%04d", F.floor(number / 12) % 12 + 1, number % 12 + 1, F.floor(number / 144) + first_year)

    both = ((year - first_year) * 144 + (one - 1) * 12 + two - 1).cast("bigint")
    out = F.when(one.between(1, 12) & two.between(1, 12), _with(permuted_number(both, (240, 240), key + "date"), written))
    for form, day in (("MM/dd/yyyy", two), ("dd/MM/yyyy", one)):
        date = F.try_to_date(match, form)
        out = out.when((day > 12) & date.isNotNull(), F.date_format(permuted_late_day(date, key + "date"), form))
    return F.when(year.between(first_year, first_year + 399), out)


def date_pseudonym(match: Column, key: str) -> Column:
    """Another date from 1800 to 2199 in the same form, or the match itself if it is no such date."""
    out = F.when(match.rlike(r"^\d\d/\d\d/\d{4}$"), F.coalesce(_slashed_date_pseudonym(match, key), match)).otherwise(match)
    for form in ("dd.MM.yyyy", "yyyy/MM/dd", "yyyy-MM-dd"):
        shape = "^" + "".join(r"\d" if char.isalpha() else f"[{char}]" for char in form) + "$"
        day = F.when(match.rlike(shape), F.datediff(F.try_to_date(match, form), F.lit(_FIRST_DAY).cast("date")))
        moved = permuted_number(day, _DAYS, key + "date").cast("int")
        written = F.date_format(F.date_add(F.lit(_FIRST_DAY).cast("date"), moved), form)
        out = F.when(day.between(0, _DAYS[0] * _DAYS[1] - 1), written).otherwise(out)
    return out


def pseudonym(match: Column, key: str) -> Column:
    """The pseudonym of a whole match of ANY."""
    name = F.substring_index(match, "@", 1)
    return (
        F.when(match.contains("@"), F.concat(permuted_text(name, key + "name"), F.substr(match, F.length(name) + 1)))
        .when(match.rlike(f"^(?:{ADDRESS})$"), address_pseudonym(match, key))
        .when(match.rlike(f"^(?:{DATE})$"), date_pseudonym(match, key))
        .when(match.rlike(f"^(?:{CARD})$"), card_pseudonym(match, key))
        .otherwise(number_pseudonym(match, key))
    )


def pseudonymise(docs: DataFrame, key: str, column: str = "text") -> DataFrame:
    """The documents with personal data in ``column`` replaced; all other columns and rows stay as they are.

    Null and empty texts stay too. Keep the key secret and the same for all documents whose values should
    stay linked. No row is shuffled, and no Python runs on the executors.
    """
    text = F.col(f"`{column}`")
    pieces = F.split(text, ANY, -1)
    others = F.transform(F.regexp_extract_all(text, F.lit(ANY), F.lit(0)), lambda match: pseudonym(match, key))
    rebuilt = F.array_join(F.zip_with(pieces, others, lambda piece, other: F.concat(piece, F.coalesce(other, F.lit("")))), "")
    return docs.withColumn(column, F.when(text.rlike("[0-9@]") & text.rlike(ANY), rebuilt).otherwise(text))
