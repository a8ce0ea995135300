"""Format-preserving pseudonyms for personal data in texts.

E-mail addresses, international phone numbers, payment card numbers, IPv4 addresses and
calendar dates are found by one pattern, validated, and replaced by another value of
the same format: a card number stays valid, an address keeps four octets, a date stays a
date.  The replacement is a keyed Feistel permutation of the value, so equal values get
equal pseudonyms in every document, different values get different ones, and nobody
without the key can undo it.  What fails validation is left as it is.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demandlab.llm.columns import let

EMAIL = r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
DATE = r"(?<![\p{L}\p{N}./-])(?:\d{4}-\d{2}-\d{2}|\d{2}/\d{2}/\d{4}|\d{2}\.\d{2}\.\d{4})(?![\p{L}\p{N}]|[./-]\d)"
IPV4 = r"(?<![\p{L}\p{N}.])\d{1,3}(?:\.\d{1,3}){3}(?![\p{L}\p{N}]|\.\d)"
# Values that end a phone number before them: a possible address or date, or card numbers as they are written.
OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
DAY_OR_MONTH = r"(?:0[1-9]|[12]\d|3[01])"
WRITTEN_CARD = r"(?:\d{13,19}|\d{4}(?:[ -]\d{4}){3}(?:(?:[ -]\d{4}){4})*+(?![ -]\d{4})|\d{4}[ -]\d{6}[ -]\d{4,5})(?![\p{L}\p{N}])"
NEXT_VALUE = (
    rf"(?:(?={OCTET}(?:\.{OCTET}){{3}}(?!\d)){IPV4}|{WRITTEN_CARD}"
    rf"|(?=(?:19|20)\d\d-{DAY_OR_MONTH}|{DAY_OR_MONTH}[/.]{DAY_OR_MONTH}[/.](?:19|20)\d\d){DATE})"
)
AREA = r"(?:[ .-]?\(\d{2,4}\)|[ .-]?\d{2,4})"
# Numbers of country code 1 have ten digits.  Others end before the next value, unless too little is left of them.
PHONE = (
    r"(?<![\p{L}\p{N}])\+(?:1[ .-]?(?:\(\d{3}\)|\d{3})[ .-]?\d{3}[ .-]?\d{4}"
    rf"|\d{{1,3}}{AREA}(?:(?:[ .-](?!{NEXT_VALUE}))?\d{{2,4}}){{1,4}}"
    rf"|\d{{1,3}}{AREA}(?:[ .-]?\d{{2,4}}){{1,4}})(?!\d)"
)
# Numbers side by side, up to the next value of another kind; cards may stand anywhere among them.
NUMBERS = (
    r"(?<![\p{L}\p{N}.])(?=\d(?:[ -]?\d){12})\d++(?![\p{L}\p{N}])"
    rf"(?:[ -](?!{EMAIL}|{DATE}|{IPV4})\d++(?![\p{{L}}\p{{N}}]))*+"
)
# Digits in each group of a card number as it is written, and how many groups that can be, the usual ones first.
CARD_GROUPS = r"^(?:4 4 4 4|4 6 [45]|4 4 4 4 3|6 13|1[3-9])$"
CARD_SIZES = (4, 3, 5, 2, 1)
PERSONAL = "|".join((EMAIL, DATE, IPV4, PHONE, NUMBERS))

ROUNDS = 8
# Dates from 1900-01-01 on; their number is the product of the two Feistel halves' ranges.
FIRST_DAY = "1900-01-01"
DAY_HALVES = (270, 271)
# Date formats by the mark between their parts: ISO, month first, day first.
DATE_FORMATS = {"-": "yyyy-MM-dd", "/": "MM/dd/yyyy", ".": "dd.MM.yyyy"}
# Read when a date with slashes has no month first.  Its pseudonym has none either, so no other date gets the same one:
# days are permuted until one is after the 12th, which more turns than this never take.
DAY_FIRST = "dd/MM/yyyy"
DAY_FIRST_TURNS = 64

# First and last letters of alphabets; a letter is replaced by one of the same alphabet and case.
ALPHABETS = (
    "09", "az", "AZ", "\u00df\u00f6", "\u00f8\u00ff", "\u00c0\u00d6", "\u00d8\u00de", "\u0100\u017f",  # digits, Latin
    "\u03b1\u03c9", "\u0391\u03a1", "\u0430\u044f", "\u0410\u042f", "\u05d0\u05ea", "\u0620\u064a", "\u0905\u0939",  # Greek to Devanagari
    "\u3041\u3096", "\u30a1\u30fa", "\u4e00\u9fff", "\uac00\ud7a3",  # Japanese, Chinese, Korean
)


def _digest(key: str, kind: str, turn: Column, half: Column) -> Column:
    return F.sha2(F.concat_ws("|", F.lit(key), F.lit(kind), turn.cast("string"), half.cast("string")), 256)


def permute_number(value: Column, left: int, right: int, key: str, kind: str) -> Column:
    """Keyed permutation of the whole numbers from 0 to ``left * right - 1``."""

    def turn(state: Column, i: Column) -> Column:
        def moved(half: Column, other: Column, size: int) -> Column:
            shift = F.conv(F.substring(_digest(key, kind, i, other), 1, 15), 16, 10).cast("long")
            return (half + shift % F.lit(size)) % F.lit(size)

        even = i % F.lit(2) == 0
        return F.struct(
            F.when(even, moved(state["l"], state["r"], left)).otherwise(state["l"]).alias("l"),
            F.when(even, state["r"]).otherwise(moved(state["r"], state["l"], right)).alias("r"),
        )

    start = F.struct(F.floor(value / F.lit(right)).cast("long").alias("l"), (value % F.lit(right)).cast("long").alias("r"))
    return F.aggregate(
        F.sequence(F.lit(0), F.lit(ROUNDS - 1)), start, turn, lambda s: s["l"] * F.lit(right) + s["r"]
    )


def permute_text(value: Column, key: str, kind: str) -> Column:
    """Keyed permutation of the texts of one format: digits become digits, letters others of ``ALPHABETS``.

    Other characters stay.  Each round shifts one half's characters by amounts hashed from the other half.
    """
    alphabets = F.array(*[F.struct(F.lit(a).alias("first"), F.lit(z).alias("last"), F.lit(ord(a)).alias("from"), F.lit(ord(z) - ord(a) + 1).alias("size")) for a, z in ALPHABETS])

    def shifted(text: Column, digest: Column) -> Column:
        def one(c: Column, i: Column) -> Column:
            by = F.conv(F.substring(digest, i % F.lit(16) * F.lit(4) + F.lit(1), F.lit(4)), 16, 10).cast("int")

            def within(alphabet: Column) -> Column:
                code = (F.ascii(c) - alphabet["from"] + by) % alphabet["size"] + alphabet["from"]
                return F.decode(F.unhex(F.lpad(F.hex(code), 4, "0")), "UTF-16BE")

            own = F.get(F.filter(alphabets, lambda a: c.between(a["first"], a["last"])), F.lit(0))
            return let(own, lambda a: F.coalesce(within(a), c))

        return F.array_join(F.transform(F.split(text, ""), one), "")

    def turn(state: Column, i: Column) -> Column:
        even = i % F.lit(2) == 0
        return F.struct(
            F.when(even, shifted(state["l"], _digest(key, kind, i, state["r"]))).otherwise(state["l"]).alias("l"),
            F.when(even, state["r"]).otherwise(shifted(state["r"], _digest(key, kind, i, state["l"]))).alias("r"),
        )

    cut = F.floor(F.length(value) / F.lit(2)).cast("int")
    start = F.struct(
        F.substring(value, F.lit(1), cut).alias("l"), F.substring(value, cut + F.lit(1), F.length(value)).alias("r")
    )
    return F.aggregate(F.sequence(F.lit(0), F.lit(ROUNDS - 1)), start, turn, lambda s: F.concat(s["l"], s["r"]))


def _luhn_sum(digits: Column, first_doubled: int) -> Column:
    """Checksum of a digit string from its right end; every second digit counts double, from ``first_doubled``."""

    def add(total: Column, at: Column) -> Column:
        digit = F.substring(digits, F.length(digits) - at, F.lit(1)).cast("int")
        twice = digit * F.lit(2)
        doubled = F.when(twice > 9, twice - F.lit(9)).otherwise(twice)
        return total + F.when(at % F.lit(2) == first_doubled, doubled).otherwise(digit)

    return F.aggregate(F.sequence(F.lit(0), F.length(digits) - F.lit(1)), F.lit(0), add)


def _refill(shape: Column, digits: Column) -> Column:
    """``shape`` with its digits replaced in turn by ``digits``."""

    def put(state: Column, c: Column) -> Column:
        is_digit = c.between("0", "9")
        return F.struct(
            (state["n"] + F.when(is_digit, 1).otherwise(0)).alias("n"),
            F.concat(state["out"], F.when(is_digit, F.substring(digits, state["n"], F.lit(1))).otherwise(c)).alias("out"),
        )

    return F.aggregate(
        F.split(shape, ""), F.struct(F.lit(1).alias("n"), F.lit("").alias("out")), put, lambda s: s["out"]
    )


def _card(found: Column, key: str) -> Column:
    """Null if the checksum is wrong."""

    def renumbered(digits: Column) -> Column:
        payload = permute_text(F.substring(digits, F.lit(1), F.length(digits) - F.lit(1)), key, "card")
        closed = let(payload, lambda p: F.concat(p, ((F.lit(10) - _luhn_sum(p, 0) % 10) % 10).cast("string")))
        return F.when(_luhn_sum(digits, 1) % 10 == 0, let(closed, lambda d: _refill(found, d)))

    return let(F.regexp_replace(found, "[^0-9]", ""), renumbered)


def _numbers(found: Column, key: str) -> Column:
    """``(n, text)`` of numbers side by side, with the ``n`` cards among them replaced.

    Cards in their written groupings are taken from left to right, whatever stands beside them.  Digits
    grouped in any other way are no card: of such numbers every tenth would pass the checksum by chance.
    """

    def scanned(groups: Column) -> Column:
        def put(state: Column, i: Column) -> Column:
            def card(size: Column) -> Column:
                here = F.slice(groups, i + F.lit(1), size)
                digits = F.transform(here, lambda g: F.length(F.regexp_replace(g, "[^0-9]", "")).cast("string"))
                written = (F.size(here) == size) & F.array_join(digits, " ").rlike(CARD_GROUPS)
                return F.struct(size.alias("size"), F.when(written, _card(F.array_join(here, ""), key)).alias("text"))

            def step(card: Column) -> Column:
                return F.struct(
                    (state["n"] + F.when(card.isNull(), 0).otherwise(1)).alias("n"),
                    F.concat(state["text"], F.coalesce(card["text"], F.get(groups, i))).alias("text"),
                    (i + F.coalesce(card["size"], F.lit(1))).alias("next"),
                )

            cards = F.filter(F.transform(F.array(*map(F.lit, CARD_SIZES)), card), lambda c: c["text"].isNotNull())
            return F.when(i < state["next"], state).otherwise(let(F.get(cards, F.lit(0)), step))

        start = F.struct(F.lit(0).alias("n"), F.lit("").alias("text"), F.lit(0).alias("next"))
        return F.aggregate(
            F.sequence(F.lit(0), F.size(groups) - F.lit(1)), start, put, lambda s: F.struct(s["n"].alias("n"), s["text"].alias("text"))
        )

    return let(F.regexp_extract_all(found, F.lit(r"[ -]?\d+"), F.lit(0)), scanned)


def _counted(old: Column, new: Column) -> Column:
    return F.struct((old != new).cast("int").alias("n"), new.alias("text"))


def _joined(around: Column, new: Column) -> Column:
    """``(n, text)`` of the texts ``around`` matches with the matches' own ``(n, text)`` between them."""
    return let(
        new,
        lambda m: F.struct(
            F.aggregate(m, F.lit(0), lambda n, one: n + one["n"]).alias("n"),
            F.array_join(F.transform(around, lambda t, i: F.concat(t, F.coalesce(F.get(m, i)["text"], F.lit("")))), "").alias("text"),
        ),
    )


def _phone(found: Column, key: str) -> Column:
    """The country code stays; the rest is permuted."""
    code = F.regexp_extract(found, r"^\+\d{1,3}(?=\D)|^\+\d", 0)
    rest = F.substring(found, F.length(code) + F.lit(1), F.length(found))
    digits = permute_text(F.regexp_replace(rest, "[^0-9]", ""), key, "phone")
    return F.concat(code, let(digits, lambda d: _refill(rest, d)))


def _ipv4(found: Column, key: str) -> Column:
    def renumbered(parts: Column) -> Column:
        value = F.aggregate(parts, F.lit(0).cast("long"), lambda total, p: total * F.lit(256) + p)
        octets = let(
            permute_number(value, 1 << 16, 1 << 16, key, "ipv4"),
            lambda v: F.concat_ws(".", *[(F.shiftright(v, s) % F.lit(256)).cast("string") for s in (24, 16, 8, 0)]),
        )
        return F.when(F.exists(parts, lambda p: p > 255), found).otherwise(octets)

    return let(F.transform(F.split(found, r"\."), lambda p: p.cast("long")), renumbered)


def _date(found: Column, key: str) -> Column:
    first = F.lit(FIRST_DAY).cast("date")

    def moved(form: str, permuted: Callable[[Column], Column]) -> Column:
        """Null if ``found`` is no date of this form."""
        day = F.datediff(F.try_to_timestamp(found, F.lit(form)).cast("date"), first)
        known = day.between(0, DAY_HALVES[0] * DAY_HALVES[1] - 1)
        return F.when(known, F.date_format(F.date_add(first, permuted(day).cast("int")), form))

    def once(day: Column) -> Column:
        return permute_number(day, *DAY_HALVES, key, "date")

    def until_day_first(day: Column) -> Column:
        def turn(at: Column, i: Column) -> Column:
            done = (i > 0) & (F.dayofmonth(F.date_add(first, at.cast("int"))) > 12)
            return F.when(done, at).otherwise(once(at))

        return F.aggregate(F.sequence(F.lit(0), F.lit(DAY_FIRST_TURNS)), day.cast("long"), turn)

    out = found
    for mark, form in DATE_FORMATS.items():
        ways = [moved(form, once)] + ([moved(DAY_FIRST, until_day_first)] if mark == "/" else [])
        out = F.when(F.contains(found, F.lit(mark)), F.coalesce(*ways, found)).otherwise(out)
    return out


def pseudonym(found: Column, key: str) -> Column:
    """``(n, text)`` of one match of ``PERSONAL``: its pseudonyms' number, and the match with them in place of what is valid."""
    user = F.substring_index(found, "@", 1)
    email = F.concat(permute_text(user, key, "email"), F.substring(found, F.length(user) + F.lit(1), F.length(found)))
    other = (
        F.when(F.contains(found, F.lit("@")), email)
        .when(found.startswith("+"), _phone(found, key))
        .when(found.rlike(rf"^(?:{IPV4})$"), _ipv4(found, key))
        .when(found.rlike(rf"^(?:{DATE})$"), _date(found, key))
    )
    return let(other, lambda new: F.when(new.isNull(), _numbers(found, key)).otherwise(_counted(found, new)))


def pseudonymize(documents: DataFrame, key: str, text_col: str = "text") -> DataFrame:
    """``documents`` with personal data in ``text_col`` replaced and ``n_pseudonyms`` counting the replacements.

    Whoever has ``key`` can undo the pseudonyms, so it has to be a secret; it must not be empty.  Every row is
    treated alone.  Null and empty texts stay and count 0.  The text around the replaced values does not
    change.  An input column ``n_pseudonyms`` is replaced; all others stay, whatever their names.
    """
    if not key:
        raise ValueError("pseudonyms need a secret key")
    kept = [c for c in documents.columns if c != "n_pseudonyms"]
    text = F.col(f"row.{text_col}")
    rows = documents.select(F.struct(*kept).alias("row")).withColumn("found", F.regexp_extract_all(text, F.lit(PERSONAL), F.lit(0)))
    new = _joined(F.split(text, PERSONAL, -1), F.transform("found", lambda m: pseudonym(m, key)))
    out = rows.select("row", F.when(F.size("found") > 0, new).alias("new"))
    return out.select(
        *[F.coalesce("new.text", text).alias(c) if c == text_col else F.col(f"row.`{c}`").alias(c) for c in kept],
        F.coalesce("new.n", F.lit(0)).alias("n_pseudonyms"),
    )
