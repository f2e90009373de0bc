"""Format-preserving pseudonyms of personal data, as Spark SQL expressions.

A value is split into two numbers (l, r) below (a, b) that cover its format
exactly. A keyed Feistel network permutes the pairs, and the result is written
in the same format: equal values get equal pseudonyms in every document,
different values different ones, and every pseudonym is as valid as its value.
"""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame, functions as F

ROUNDS = 8
#: Spark setting with the secret key; whoever knows it can undo the pseudonyms.
KEY_SETTING = "spark.depsight.pseudonymKey"

EMAIL = r"(?<![\w.%+-])[\w.%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+"
IPV4 = r"(?<![\w.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?!\w|\.\d)"
SSN = r"(?<![\w-])(?!000|666|9)\d{3}-(?!00)\d{2}-(?!0000)\d{4}(?![\w-])"
DATE = r"(?<![\w/.-])(?:(?:19|20)\d{2}-[01]\d-[0-3]\d|[0-3]\d[/.][01]\d[/.](?:19|20)\d{2})(?![\w/-])"
PHONE = r"(?<![\w.-])(?:\+?1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}(?![\w-])"
CARD = r"(?<![\w.-])(?:\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5})(?![\w-])"
KINDS = {"email": EMAIL, "ip": IPV4, "ssn": SSN, "date": DATE, "phone": PHONE, "card": CARD}
#: Days from 1900-01-01 to 2099-12-31: 17 x 4297.
DAYS = (17, 4297)


def _let(value: Column, body) -> Column:
    """``body`` of a value that is worked out once."""
    return F.transform(F.array(value), body)[0]


def _digest(key: str, kind: str, turn: Column, value: Column) -> Column:
    """A keyed pseudo-random number below 2^60."""
    text = F.concat_ws("|", F.lit(key), F.lit(kind), turn.cast("string"), value.cast("string"), F.lit(key))
    return F.conv(F.substring(F.sha2(text, 256), 1, 15), 16, 10).cast("bigint")


def permuted(key: str, kind: str, left: Column, right: Column, a: Column, b: Column) -> Column:
    """(l, r) of a value after ``ROUNDS`` rounds; one-to-one on the pairs below (a, b)."""
    start = F.struct(left.cast("bigint").alias("l"), right.cast("bigint").alias("r"),
                     a.cast("bigint").alias("a"), b.cast("bigint").alias("b"))

    def turn(s: Column, i: Column) -> Column:
        return F.struct(s["r"].alias("l"), ((s["l"] + F.pmod(_digest(key, kind, i, s["r"]), s["a"])) % s["a"]).alias("r"),
                        s["b"].alias("a"), s["a"].alias("b"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, turn)


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, r"\D", "")


def _padded(number: Column, width) -> Column:
    return F.lpad(number.cast("string"), width, "0")


def _number(text: Column, start, length) -> Column:
    return F.substr(text, F.lit(start) if isinstance(start, int) else start,
                    F.lit(length) if isinstance(length, int) else length).cast("bigint")


def _refill(shape: Column, digits: Column) -> Column:
    """``shape`` with its digits replaced, in order, by ``digits``."""
    return F.array_join(F.transform(F.split(shape, ""), lambda c, i: F.when(
        c.rlike(r"\d"), F.substr(digits, F.length(_digits(F.substr(shape, F.lit(1), i + 1))), F.lit(1))).otherwise(c)), "")


def _luhn(digits: Column) -> Column:
    """Sum of the Luhn check, the last digit counting once."""
    def add(total: Column, i: Column) -> Column:
        d = F.substr(digits, F.length(digits) - i, F.lit(1)).cast("int")
        twice = d * 2
        return total + F.when(i % 2 == 1, F.when(twice > 9, twice - 9).otherwise(twice)).otherwise(d)
    return F.aggregate(F.sequence(F.lit(0), F.length(digits) - 1), F.lit(0), add)


def _card(key: str, value: Column) -> Column:
    def change(d: Column) -> Column:
        half = ((F.length(d) - 2) / 2).cast("int")
        rest = F.length(d) - 2 - half
        moved = permuted(key, "card", _number(d, 2, half), _number(d, half + 2, rest), F.pow(F.lit(10), half), F.pow(F.lit(10), rest))
        body = _let(moved, lambda p: F.concat(F.substr(d, F.lit(1), F.lit(1)), _padded(p["l"], half), _padded(p["r"], rest), F.lit("0")))
        return _let(body, lambda x: F.concat(F.expr("''"), F.substr(x, F.lit(1), F.length(x) - 1),
                                             F.pmod(-_luhn(x), F.lit(10)).cast("string")))
    return _let(_digits(value), lambda d: F.when(_luhn(d) % 10 == 0, _refill(value, change(d))).otherwise(value))


def _phone(key: str, value: Column) -> Column:
    """Numbers that can be dialled move among themselves, and so do those whose area code or exchange starts with 0 or 1."""
    def change(d: Column) -> Column:
        n = F.length(d)
        area, rest = _number(d, n - 9, 3), _number(d, n - 6, 7)
        low, short = area < 200, rest < 2_000_000
        first, least = F.when(low, 0).otherwise(200), F.when(low | short, 0).otherwise(2_000_000)
        moved = permuted(key, "phone", area - first, rest - least, F.when(low, 200).otherwise(800),
                         F.when(low, 10_000_000).when(short, 2_000_000).otherwise(8_000_000))
        return _let(moved, lambda p: F.concat(F.substr(d, F.lit(1), n - 10), _padded(p["l"] + first, 3), _padded(p["r"] + least, 7)))
    return _let(_digits(value), lambda d: _refill(value, change(d)))


def _ssn(key: str, value: Column) -> Column:
    area, group, serial = _number(value, 1, 3), _number(value, 5, 2), _number(value, 8, 4)
    moved = permuted(key, "ssn", area - 1 - (area > 666).cast("int"), (group - 1) * 9999 + serial - 1, F.lit(898), F.lit(99 * 9999))
    return _let(moved, lambda p: F.concat_ws(
        "-", _padded(p["l"] + 1 + (p["l"] >= 665).cast("int"), 3), _padded((p["r"] / 9999).cast("int") + 1, 2), _padded(p["r"] % 9999 + 1, 4)))


def _ip(key: str, value: Column) -> Column:
    o = [F.split_part(value, F.lit("."), F.lit(i + 1)).cast("int") for i in range(4)]
    moved = permuted(key, "ip", o[0] * 256 + o[1], o[2] * 256 + o[3], F.lit(1 << 16), F.lit(1 << 16))
    return _let(moved, lambda p: F.concat_ws(".", *[x.cast("string") for s in ("l", "r") for x in (
        F.shiftright(p[s], 8), p[s].bitwiseAND(F.lit(255)))]))


def _date(key: str, value: Column) -> Column:
    iso = value.rlike(r"^\d{4}-")
    day = F.when(iso, F.try_to_date(value, "yyyy-MM-dd")).otherwise(F.try_to_date(F.translate(value, "/.", "--"), "dd-MM-yyyy"))

    def change(d: Column) -> Column:
        moved = permuted(key, "date", (d / DAYS[1]).cast("int"), d % DAYS[1], F.lit(DAYS[0]), F.lit(DAYS[1]))
        new = _let(moved, lambda p: F.date_add(F.lit("1900-01-01").cast("date"), (p["l"] * DAYS[1] + p["r"]).cast("int")))
        return F.when(iso, F.date_format(new, "yyyy-MM-dd")).otherwise(_refill(value, F.date_format(new, "ddMMyyyy")))
    return _let(F.datediff(day, F.lit("1900-01-01").cast("date")), lambda d: F.when(d.isNull(), value).otherwise(change(d)))


def _email(key: str, value: Column) -> Column:
    """The part before the @: letters move among letters and digits among digits, each half keyed by the other."""
    name, half = F.split_part(value, F.lit("@"), F.lit(1)), (F.length(F.split_part(value, F.lit("@"), F.lit(1))) / 2).cast("int")

    def shifted(part: Column, other: Column, i: Column) -> Column:
        def move(c: Column, at: Column) -> Column:
            step = _digest(key, "email", i * 1000 + at, other)
            code = F.ascii(c)
            return (F.when(c.rlike("[a-z]"), F.char(F.lit(97) + (code - 97 + F.pmod(step, F.lit(26))) % 26))
                    .when(c.rlike("[A-Z]"), F.char(F.lit(65) + (code - 65 + F.pmod(step, F.lit(26))) % 26))
                    .when(c.rlike("[0-9]"), F.char(F.lit(48) + (code - 48 + F.pmod(step, F.lit(10))) % 10)).otherwise(c))
        return F.array_join(F.transform(F.split(part, ""), move), "")
    start = F.struct(F.substr(name, F.lit(1), half).alias("l"), F.substr(name, half + 1, F.length(name)).alias("r"))
    moved = F.aggregate(F.sequence(F.lit(1), F.lit(4)), start,
                        lambda s, i: F.struct(s["r"].alias("l"), shifted(s["l"], s["r"], i).alias("r")))
    return _let(moved, lambda p: F.concat(p["l"], p["r"], F.lit("@"), F.split_part(value, F.lit("@"), F.lit(2))))


def kind_of(value: Column) -> Column:
    """Which kind of personal data a found value is."""
    found = F.lit("card")
    for kind in ("phone", "date", "ssn", "ip", "email"):
        found = F.when(value.rlike("^(?:" + KINDS[kind] + ")$"), kind).otherwise(found)
    return found


def pseudonym(key: str, value: Column) -> Column:
    """The pseudonym of one found value; a number or date that fails its check is left as it is."""
    made = {"email": _email, "ip": _ip, "ssn": _ssn, "date": _date, "phone": _phone, "card": _card}
    out = value
    for kind, change in made.items():
        out = F.when(kind_of(value) == kind, change(key, value)).otherwise(out)
    return out


def pseudonymise(docs: DataFrame, key: str | None = None) -> DataFrame:
    """(doc_id, text, replaced): every document with its personal data under pseudonyms.

    E-mail names, IPv4 addresses, social security numbers, dates from 1900 to
    2099, ten-digit telephone numbers with any area code and payment cards are found in the
    whole text; ``replaced`` lists (kind, pseudonym) in order. A text without
    any, an empty text and a null text stay as they are, with an empty list.
    The key comes from the setting ``spark.depsight.pseudonymKey`` unless given.
    Without either, a random one is made for the session: its pseudonyms agree
    with each other, but not with those of other sessions.
    """
    conf = docs.sparkSession.conf
    if not key and not conf.get(KEY_SETTING, None):
        conf.set(KEY_SETTING, secrets.token_hex(32))
    key = key or conf.get(KEY_SETTING)
    pattern = F.lit("|".join(KINDS.values()))
    found = docs.select("doc_id", "text", F.coalesce(F.regexp_extract_all("text", pattern, F.lit(0)), F.array().cast("array<string>")).alias("found"))
    new = found.withColumn("new", F.transform("found", lambda v: F.struct(v.alias("old"), kind_of(v).alias("kind"), pseudonym(key, v).alias("new"))))
    parts = F.split("text", "|".join(KINDS.values()), -1)
    whole = F.array_join(F.transform(parts, lambda p, i: F.concat(p, F.coalesce(F.get("new", i)["new"], F.lit("")))), "")
    return new.select("doc_id", F.when(F.size("found") > 0, whole).otherwise(F.col("text")).alias("text"), F.transform(
        F.filter("new", lambda x: x["old"] != x["new"]), lambda x: F.struct(x["kind"].alias("kind"), x["new"].alias("pseudonym"))).alias("replaced"))
