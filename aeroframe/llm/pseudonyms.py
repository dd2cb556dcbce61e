"""Pseudonyms for personal data that keep the data's format.

Numbers and dates that pass their checks are replaced by others of the same
form: a keyed Feistel network permutes all valid values of a format, so equal
values get equal pseudonyms in every document, different values stay different,
and only the key's holder can reverse them. Everything is one Spark SQL expression,
put together here as text from small functions that take and return SQL. The key
is read from a one-row table, as query plans and event logs print constants.

=============  ==========================================================
found          becomes
=============  ==========================================================
card number    digits of the same length with a right check digit
phone number   the same country code and layout, other digits
IBAN           the same country and layout, another account with right check digits
IPv4 address   another address
US SSN         another number in a valid range
date           another date from 1900 to 2099 in the same notation
e-mail         other letters and digits, same length and last domain part
secret         other letters and digits (values of password=, token= and so on,
               and access key ids)
=============  ==========================================================

A secret behind a colon must hold a digit, so that prose stays. Text that only
looks like one of these (a failed check digit, the 31st of February, a version
number) stays as it is.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROUNDS = 8
_RESULT = "pseudonymize result"
_KEY = "pseudonymize key"

_OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
_NUMBERS = {
    "ssn": r"(?<![\w-])\d{3}-\d{2}-\d{4}(?![\w-])",
    "iso_date": r"(?<![\w-])\d{4}-\d{2}-\d{2}(?![\d-])",
    "slash_date": r"(?<![\w/])\d{2}/\d{2}/\d{4}(?![\d/])",
    "dot_date": r"(?<![\w.])\d{2}\.\d{2}\.\d{4}(?!\.?\d)",
    "ip": rf"(?<![\w.])(?<!(?i:version|release|build)[ :]{{1,2}}){_OCTET}(?:\.{_OCTET}){{3}}(?!\.?\d)",
    "foreign_phone": r"(?<![\w+(])\+\d{1,3}(?:[ .-]?\(?\d\)?){7,12}(?![\w-])",
    "phone": r"(?<![\w+(])(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\)[ .-]?|\d{3}[ .-])\d{3}[ .-]\d{4}(?![\w-])",
    "card": r"(?<![\w.-])(?:\d{13,19}|\d{4}(?: \d{4}){3}|\d{4}(?:-\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5})(?![\w-])",
}
_WORDS = {
    "email": r"(?<![\w.+-])[\w.+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+",
    "secret": (
        r"(?=[pstaPSTA])(?:(?i:(?<![a-z0-9])(?:password|passwd|secret|token|api[_-]?key)\s{0,3}"
        r"(?:=\s{0,3}[\"']?[a-z0-9_+/-]{8,}|:\s{0,3}[\"']?(?=[a-z_+/-]*\d)[a-z0-9_+/-]{12,}))|(?<!\w)AKIA[0-9A-Z]{16}(?!\w))"
    ),
    "iban": r"(?<!\w)[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?!\w)",
}
FORMATS = _NUMBERS | _WORDS
# All numbers start with a digit, a plus sign or a bracket, which is quick to rule out.
PATTERN = "|".join([rf"(?=[\d+(])(?:{'|'.join(_NUMBERS.values())})", *_WORDS.values()])

# The days from 1900-01-01 to 2099-12-31 number 17 times 4297.
_FIRST_DAY, _DAYS = "DATE'1900-01-01'", (17, 4297)


def text(value: str) -> str:
    """A SQL string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def let(name: str, value: str, use: str) -> str:
    """SQL for ``use`` with ``value`` computed once under ``name``."""
    return f"transform(array({value}), {name} -> {use})[0]"


def _digest(key: str, *parts: str) -> str:
    return f"sha2(concat_ws('|', {key}, {', '.join(f'CAST({part} AS STRING)' for part in parts)}), 256)"


def feistel_pair(a: str, b: str, size_a: str, size_b: str, key: str) -> str:
    """A keyed permutation of all pairs with 0 <= a < size_a and 0 <= b < size_b, as a struct (a, b)."""

    def moved(value: str, other: str, size: str) -> str:
        digest = _digest(key, size_a, size_b, "turn", other)
        return f"pmod({value} + CAST(conv(substring({digest}, 1, 12), 16, 10) AS BIGINT), {size})"

    return f"""aggregate(
        sequence(0, {ROUNDS - 1}),
        named_struct('a', CAST({a} AS BIGINT), 'b', CAST({b} AS BIGINT)),
        (pair, turn) -> IF(turn % 2 = 0,
            named_struct('a', {moved("pair.a", "pair.b", size_a)}, 'b', pair.b),
            named_struct('a', pair.a, 'b', {moved("pair.b", "pair.a", size_b)})))"""


def permute_digits(digits: str, key: str) -> str:
    """A keyed permutation of all digit strings of the same length, from 2 to 36 digits."""
    half, rest = "CAST(length(digits) DIV 2 AS INT)", "CAST(length(digits) - length(digits) DIV 2 AS INT)"
    pair = feistel_pair(
        f"substring(digits, 1, {half})",
        f"substring(digits, {half} + 1)",
        f"CAST(rpad('1', {half} + 1, '0') AS BIGINT)",
        f"CAST(rpad('1', {rest} + 1, '0') AS BIGINT)",
        key,
    )
    joined = f"concat(lpad(CAST(p.a AS STRING), {half}, '0'), lpad(CAST(p.b AS STRING), {rest}, '0'))"
    return let("digits", digits, let("p", pair, joined))


def permute_text(value: str, key: str) -> str:
    """A keyed permutation of strings that keeps every character's kind: digit, small or capital letter, other."""

    def shifted(part: str, other: str) -> str:
        by = "CAST(conv(substring(digest, at % 31 * 2 + 1, 2), 16, 10) AS INT)"
        letter = f"""CASE
            WHEN c BETWEEN '0' AND '9' THEN char(48 + (ascii(c) - 48 + {by}) % 10)
            WHEN c BETWEEN 'a' AND 'z' THEN char(97 + (ascii(c) - 97 + {by}) % 26)
            WHEN c BETWEEN 'A' AND 'Z' THEN char(65 + (ascii(c) - 65 + {by}) % 26)
            ELSE c END"""
        letters = f"array_join(transform(split({part}, ''), (c, at) -> {letter}), '')"
        return let("digest", _digest(key, "turn", other), letters)

    return let(
        "whole",
        value,
        f"""aggregate(
            sequence(0, {ROUNDS - 1}),
            named_struct('a', substring(whole, 1, CAST(length(whole) DIV 2 AS INT)),
                         'b', substring(whole, CAST(length(whole) DIV 2 AS INT) + 1)),
            (pair, turn) -> IF(turn % 2 = 0,
                named_struct('a', {shifted("pair.a", "pair.b")}, 'b', pair.b),
                named_struct('a', pair.a, 'b', {shifted("pair.b", "pair.a")})),
            pair -> concat(pair.a, pair.b))""",
    )


def _digits(value: str) -> str:
    return f"regexp_replace({value}, '[^0-9]', '')"


def _refill(layout: str, digits: str) -> str:
    """``layout`` with its digits replaced, in order, by ``digits``."""
    place = f"length({_digits(f'substring({layout}, 1, at + 1)')})"
    letter = f"IF(c BETWEEN '0' AND '9', substring(filling, {place}, 1), c)"
    return let("filling", digits, f"array_join(transform(split({layout}, ''), (c, at) -> {letter}), '')")


def luhn_sum(digits: str) -> str:
    """The sum that card numbers keep at a multiple of ten."""
    doubled = "CAST(c AS INT) * 2 % 10 + CAST(c AS INT) DIV 5"
    return f"""aggregate(
        transform(split(reverse({digits}), ''), (c, at) -> IF(at % 2 = 0, CAST(c AS INT), CAST({doubled} AS INT))),
        0, (total, digit) -> total + digit)"""


def _card(value: str, key: str) -> str:
    body = permute_digits("left(number, length(number) - 1)", key)
    whole = let("body", body, f"concat(body, CAST((10 - {luhn_sum('concat(body, 0)')} % 10) % 10 AS STRING))")
    return let("number", _digits(value), f"IF({luhn_sum('number')} % 10 = 0, {_refill(value, whole)}, {value})")


def _phone(value: str, key: str) -> str:
    country = "left(number, length(number) - 10)"
    return let("number", _digits(value), _refill(value, f"concat({country}, {permute_digits('right(number, 10)', key)})"))


# Country codes of telephone numbers: one or two digits where they are listed here, else three.
_CALLING_CODE = r"^(1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})"


def _foreign_phone(value: str, key: str) -> str:
    country = f"regexp_extract(number, {text(_CALLING_CODE)}, 1)"
    rest = permute_digits("substring(number, length(country) + 1)", key)
    return let("number", _digits(value), let("country", country, _refill(value, f"concat(country, {rest})")))


def iban_remainder(account: str, country: str, check: str) -> str:
    """The remainder of 97 that an IBAN leaves; it is 1 if the check digits are right."""
    number = "IF(c BETWEEN '0' AND '9', ascii(c) - 48, ascii(c) - 55)"
    return f"""aggregate(split(concat({account}, {country}, {check}), ''), 0,
        (rest, c) -> (rest * IF(c BETWEEN '0' AND '9', 10, 100) + {number}) % 97)"""


def _iban(value: str, key: str) -> str:
    plain, country, account = f"replace({value}, ' ', '')", "left(plain, 2)", "substring(plain, 5)"
    check = f"lpad(CAST(98 - {iban_remainder('account', country, text('00'))} AS STRING), 2, '0')"
    other = let("account", permute_text(account, key), f"concat({country}, {check}, account)")
    letter = f"IF(c = ' ', c, substring(filling, length(replace(substring({value}, 1, at + 1), ' ', '')), 1))"
    spaced = let("filling", other, f"array_join(transform(split({value}, ''), (c, at) -> {letter}), '')")
    return let("plain", plain, f"IF({iban_remainder(account, country, 'substring(plain, 3, 2)')} = 1, {spaced}, {value})")


def _ip(value: str, key: str) -> str:
    pair = feistel_pair("n[0] * 256 + n[1]", "n[2] * 256 + n[3]", "65536", "65536", key)
    joined = "concat_ws('.', transform(array(p.a DIV 256, p.a % 256, p.b DIV 256, p.b % 256), x -> CAST(x AS STRING)))"
    return let("n", f"transform(split({value}, '[.]'), x -> CAST(x AS BIGINT))", let("p", pair, joined))


def _ssn(value: str, key: str) -> str:
    # Areas 000, 666 and 900 to 999, group 00 and serial 0000 are never issued.
    valid = "n[0] > 0 AND n[0] <> 666 AND n[0] < 900 AND n[1] > 0 AND n[2] > 0"
    pair = feistel_pair("n[0] - IF(n[0] > 666, 2, 1)", "(n[1] - 1) * 9999 + n[2] - 1", "898", "99 * 9999", key)
    other = "format_string('%03d-%02d-%04d', p.a + IF(p.a >= 665, 2, 1), p.b DIV 9999 + 1, p.b % 9999 + 1)"
    return let("n", f"transform(split({value}, '-'), x -> CAST(x AS BIGINT))", f"IF({valid}, {let('p', pair, other)}, {value})")


def _date(*notations: str) -> Callable[[str, str], str]:
    """Permutes a date written in the first of ``notations`` under which there is such a day."""

    def other(value: str, key: str) -> str:
        a, b = _DAYS
        tries = []
        for notation in notations:
            pair = feistel_pair(f"day % {a}", f"day DIV {a}", str(a), str(b), key)
            written = f"date_format(date_add({_FIRST_DAY}, CAST(p.b * {a} + p.a AS INT)), '{notation}')"
            day = f"datediff(try_to_date({value}, '{notation}'), {_FIRST_DAY})"
            tries.append(let("day", day, f"IF(day BETWEEN 0 AND {a * b - 1}, {let('p', pair, written)}, NULL)"))
        return f"coalesce({', '.join(tries)}, {value})"

    return other


def _email(value: str, key: str) -> str:
    end = f"concat('.', substring_index({value}, '.', -1))"
    return f"concat({permute_text(f'left({value}, length({value}) - length({end}))', key)}, {end})"


def _secret(value: str, key: str) -> str:
    secret = f"regexp_extract({value}, '[A-Za-z0-9_+/-]+$', 0)"
    return f"concat(left({value}, length({value}) - length({secret})), {permute_text(secret, key)})"


_PSEUDONYMS: dict[str, Callable[[str, str], str]] = {
    "ssn": _ssn,
    "iso_date": _date("yyyy-MM-dd"),
    "slash_date": _date("dd/MM/yyyy", "MM/dd/yyyy"),
    "dot_date": _date("dd.MM.yyyy"),
    "ip": _ip,
    "foreign_phone": _foreign_phone,
    "phone": _phone,
    "card": _card,
    "email": _email,
    "secret": _secret,
    "iban": _iban,
}


def pseudonym(value: str, key: str) -> str:
    """SQL for the pseudonym of one found value, or the value itself if it fails its format's checks."""
    cases = [f"WHEN {value} RLIKE {text(f'^(?:{form})$')} THEN {_PSEUDONYMS[name](value, key)}" for name, form in FORMATS.items()]
    return f"CASE {' '.join(cases)} ELSE {value} END"


def _quoted(name: str) -> str:
    return f"`{name.replace('`', '``')}`"


def pseudonymize(docs: DataFrame, key: str, text_col: str = "text", count_col: str | None = None) -> DataFrame:
    """``docs`` with personal data in ``text_col`` replaced; other columns stay as they are.

    NULL and empty texts stay NULL and empty. ``count_col`` adds the number of
    values replaced (0 for NULL), in place of any column of that name.
    """
    column, pattern = _quoted(text_col), text(PATTERN)
    # Every format holds a digit, an at sign or an equals sign; most other texts are passed over here.
    found = f"IF({column} RLIKE '[0-9@=]', regexp_extract_all({column}, {pattern}, 0), array())"
    changed = f"transform({found}, value -> named_struct('old', value, 'new', {pseudonym('value', f'`{_KEY}`')}))"
    joined = f"""IF(size(changed) = 0, {column}, array_join(
        zip_with(split({column}, {pattern}, -1), changed, (a, b) -> concat(a, coalesce(b.new, ''))), ''))"""
    result = let("changed", changed, f"named_struct('text', {joined}, 'n', size(filter(changed, v -> v.old <> v.new)))")
    keys = docs.sparkSession.createDataFrame([(key,)], "key string")
    whole = docs.withColumn(_KEY, keys.scalar()).select(*map(_quoted, docs.columns), F.expr(result).alias(_RESULT))
    out = {text_col: F.when(F.col(text_col).isNotNull(), F.col(f"{_RESULT}.text"))}
    if count_col:
        out[count_col] = F.coalesce(F.when(F.col(text_col).isNotNull(), F.col(f"{_RESULT}.n")), F.lit(0))
    return whole.withColumns(out).drop(_RESULT)
