"""Format-preserving pseudonyms for personal data in texts.

E-mail addresses, IPv4 addresses, dates, telephone, social-security and payment
card numbers are found by pattern and then validated.  What holds is replaced by
another value of the same format, chosen by a keyed Feistel permutation: equal
values get equal pseudonyms in every document, different values never share one,
and without the key nobody can tell which value a pseudonym stands for.

A Feistel network splits a value into halves and shifts each in turn by a keyed
SHA-256 of the other.  Here the halves are strings: a digit is shifted among the
digits and a letter among the letters of its case, so the format stays.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROUNDS = 4

DIGITS, LOWER, UPPER = "0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
HEX_DIGITS = "0123456789abcdef"

#: Patterns by kind, tried in this order at each place of a text.  A mail domain has at most 127 labels.
PATTERNS = {
    "email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+){0,125}\.[A-Za-z]{2,}",
    "ip": r"(?<![0-9A-Za-z.])[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}(?![0-9A-Za-z]|\.[0-9])",
    "date": r"(?<![0-9A-Za-z./-])(?:[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{2}/[0-9]{2}/[0-9]{4}|[0-9]{2}\.[0-9]{2}\.[0-9]{4})"
            r"(?![0-9A-Za-z]|[./-][0-9])",
    "ssn": r"(?<![0-9A-Za-z-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9A-Za-z]|-[0-9])",
    "phone": r"(?<![0-9A-Za-z+(])(?:(?:\+[0-9]{1,3}[ .-]?)?(?:\([0-9]{3}\)[ .-]?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}"
             r"|\+[0-9]{1,3}(?:[ .-]?[0-9]{2,4}){2,4})(?![0-9A-Za-z])",
    "card": r"(?<![0-9A-Za-z])(?:[0-9]{13,19}|[0-9]{4}(?<gap>[ -])[0-9]{4}\k<gap>[0-9]{4}\k<gap>[0-9]{1,7}|[0-9]{4}[ -][0-9]{6}[ -][0-9]{5})"
            r"(?![0-9A-Za-z])",
}
ANY_KIND = "|".join(PATTERNS.values())

#: Java date formats by the pattern they are written in; of two readings the first valid one counts.
DATE_FORMATS = {r"^.{4}-": ("yyyy-MM-dd",), r"/": ("dd/MM/yyyy", "MM/dd/yyyy"), r"\.": ("dd.MM.yyyy",)}

#: Dates are permuted within stretches of 250 * 292 days, the first of which begins in 1900.
DATE_EPOCH, DATE_SIDES = "1900-01-01", (250, 292)


def keyed_digest(key: Column, *values: Column | str) -> Column:
    """64 hex digits that nobody can tell without ``key``."""
    return F.sha2(F.concat_ws("|", key, *[F.lit(v) if isinstance(v, str) else v for v in values]), 256)


def shifted(part: Column, by: Column, key: Column, side: str, alphabets: tuple[str, ...]) -> Column:
    """``part`` with each character moved within its alphabet by a keyed hash of ``by``; a digest serves eight characters."""
    blocks = F.sequence(F.lit(0), F.floor(F.length(part) / 8))
    stream = F.array_join(F.transform(blocks, lambda block: keyed_digest(key, side, by, block)), "")

    def moved(steps: Column) -> Column:
        def move(char: Column, at: Column) -> Column:
            step = F.conv(F.substring(steps, at * 8 + 1, F.lit(8)), 16, 10).cast("long")
            result = char
            for letters in alphabets:
                found = F.instr(F.lit(letters), char)
                result = F.when(found > 0, F.substring(
                    F.lit(letters), ((found - 1 + step) % len(letters) + 1).cast("int"), F.lit(1))).otherwise(result)
            return result

        return F.array_join(F.transform(F.split(part, ""), move), "")

    return F.get(F.transform(F.array(stream), moved), F.lit(0))


def permuted(text: Column, key: Column, *alphabets: str) -> Column:
    """The pseudonym of a string of at least two characters; characters outside the ``alphabets`` stay."""
    half = F.floor(F.length(text) / 2).cast("int")
    sides = F.struct(F.substring(text, F.lit(1), half).alias("left"), F.substring(text, half + 1, F.length(text)).alias("right"))

    def turn(pair: Column, number: Column) -> Column:
        left = shifted(pair.left, F.concat_ws("|", number, pair.right), key, "left", alphabets)
        return F.struct(left.alias("left"), pair.right.alias("right"))

    def turn_back(pair: Column, number: Column) -> Column:
        right = shifted(pair.right, F.concat_ws("|", number, pair.left), key, "right", alphabets)
        return F.struct(pair.left.alias("left"), right.alias("right"))

    turns = F.sequence(F.lit(1), F.lit(2 * ROUNDS))
    return F.aggregate(turns, sides, lambda pair, number: F.when(number % 2 == 1, turn(pair, number)).otherwise(
        turn_back(pair, number)), lambda pair: F.concat(pair.left, pair.right))


def in_format(value: Column, digits: Column) -> Column:
    """``value`` with its digits replaced, in order, by ``digits``."""
    start = F.struct(F.lit("").alias("text"), F.lit(1).alias("next"))
    return F.aggregate(F.split(value, ""), start, lambda state, char: F.when(char.rlike("^[0-9]$"), F.struct(
        F.concat(state.text, F.substring(digits, state.next, F.lit(1))).alias("text"), (state.next + 1).alias("next"))
    ).otherwise(F.struct(F.concat(state.text, char).alias("text"), state.next.alias("next"))), lambda state: state.text)


def only_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def email_pseudonym(value: Column, key: Column) -> Column:
    """The name before the ``@`` is mapped; the domain, which many people share, stays."""
    name = F.concat(F.substring_index(value, "@", 1), F.lit("@"))
    return F.concat(permuted(name, key, DIGITS, LOWER, UPPER), F.substring_index(value, "@", -1))


def ip_pseudonym(value: Column, key: Column) -> Column:
    octets = F.transform(F.split(value, r"\."), lambda octet: octet.cast("int"))
    packed = F.array_join(F.transform(octets, lambda octet: F.lpad(F.lower(F.hex(octet)), 2, "0")), "")
    mixed = permuted(packed, key, HEX_DIGITS)
    mapped = F.array_join(F.transform(F.sequence(F.lit(1), F.lit(7), F.lit(2)), lambda at: F.conv(
        F.substring(mixed, at, F.lit(2)), 16, 10)), ".")
    return F.when(F.forall(octets, lambda octet: octet <= 255), mapped)


def date_pseudonym(value: Column, key: Column) -> Column:
    first, second = DATE_SIDES
    result = F.lit(None).cast("string")
    for written, formats in DATE_FORMATS.items():
        for form in reversed(formats):
            days = F.datediff(F.try_to_date(value, form), F.to_date(F.lit(DATE_EPOCH)))
            within = F.pmod(days, F.lit(first * second))
            sides = F.struct(F.floor(within / second).cast("long").alias("left"), (within % second).cast("long").alias("right"))
            mixed = F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), sides, lambda pair, number: shifted_days(
                pair, number, key), lambda pair: (pair.left * second + pair.right).cast("int"))
            mapped = F.date_format(F.date_add(F.to_date(F.lit(DATE_EPOCH)), days - within + mixed), form)
            result = F.when(value.rlike(written) & days.isNotNull(), mapped).otherwise(result)
    return result


def shifted_days(pair: Column, number: Column, key: Column) -> Column:
    def step(side: str, by: Column) -> Column:
        return F.conv(F.substring(keyed_digest(key, side, number, by), 1, 12), 16, 10).cast("long")

    first, second = DATE_SIDES
    left = (pair.left + step("left", pair.right)) % first
    return F.struct(left.alias("left"), ((pair.right + step("right", left)) % second).alias("right"))


def ssn_pseudonym(value: Column, key: Column) -> Column:
    return F.when(~value.rlike("^(000|666|9)|-00-|-0000$"), in_format(value, permuted(only_digits(value), key, DIGITS)))


def phone_pseudonym(value: Column, key: Column) -> Column:
    """The country code, if any, stays; a number of seven digits at least is mapped."""
    code = F.regexp_extract(value, r"^\+[0-9]{1,3}(?=[ .(-])", 0)
    rest = F.substring(value, F.length(code) + 1, F.length(value))
    return F.when(F.length(only_digits(rest)) >= 7, F.concat(code, in_format(rest, permuted(only_digits(rest), key, DIGITS))))


def card_pseudonym(value: Column, key: Column) -> Column:
    """The last digit is a checksum: the digits before it are mapped and it is computed anew."""
    digits = only_digits(value)
    mixed = permuted(F.substring(digits, F.lit(1), F.length(digits) - 1), key, DIGITS)
    checked = F.filter(F.transform(F.sequence(F.lit(0), F.lit(9)), lambda last: F.concat(mixed, last.cast("string"))),
                       lambda number: F.call_function("luhn_check", number))
    return F.when(F.call_function("luhn_check", digits), in_format(value, F.get(checked, F.lit(0))))


PSEUDONYMS = {"email": email_pseudonym, "ip": ip_pseudonym, "date": date_pseudonym, "ssn": ssn_pseudonym,
              "phone": phone_pseudonym, "card": card_pseudonym}


def pseudonymize(docs: DataFrame, key: str, text_column: str = "text", result_column: str = "private") -> DataFrame:
    """``docs`` with pseudonyms in ``text_column`` and, in ``result_column``, the number of values replaced by kind.

    Matches that fail validation (an octet above 255, a day that does not exist, a wrong checksum) stay as they are.
    A null text stays null and counts nothing.  A column of ``docs`` that has the name ``result_column`` is replaced.
    Whoever has ``key`` can link pseudonyms to values, so it is a secret: it must not be empty, and plans that Spark shows
    or logs don't spell it out.
    """
    if not key:
        raise ValueError("pseudonyms need a secret key")
    secret = F.col("secret")

    def replaced(value: Column) -> Column:
        """The kind and pseudonym of a match; the value itself, without a kind, if it isn't valid."""
        found = F.struct(F.lit(None).cast("string").alias("kind"), value.alias("text"))
        for kind, pseudonym in reversed(PSEUDONYMS.items()):
            # Lookarounds that need the text around a match hold at its ends as well.
            mapped = pseudonym(value, F.concat(secret, F.lit(f"|{kind}")))
            found = F.when(value.rlike(f"^(?:{PATTERNS[kind]})$"), F.struct(
                F.when(mapped.isNotNull(), F.lit(kind)).alias("kind"), F.coalesce(mapped, value).alias("text"))).otherwise(found)
        return found

    rows = docs.select(F.struct(*[docs[c] for c in docs.columns if c != result_column]).alias("row"),
                       F.regexp_extract_all(F.col(text_column), F.lit(f"({ANY_KIND})"), F.lit(1)).alias("values"),
                       docs.sparkSession.createDataFrame([(key,)], "secret string").scalar().alias("secret"))
    rows = rows.withColumn("values", F.transform("values", replaced))
    text = F.col("row").getField(text_column)
    between = F.split(text, ANY_KIND, -1)
    joined = F.array_join(F.zip_with(between, "values", lambda part, value: F.concat(part, F.coalesce(value.text, F.lit("")))), "")
    kinds = F.transform("values", lambda value: value.kind)
    counts = F.struct(*[F.coalesce(F.size(F.filter(kinds, F.lit(kind).eqNullSafe)), F.lit(0)).alias(kind)
                        for kind in PATTERNS])
    return rows.select(F.col("row").withField(text_column, F.when(F.size("values") > 0, joined).otherwise(text)).alias("row"),
                       counts.alias(result_column)).select("row.*", result_column)
