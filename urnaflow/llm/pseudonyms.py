"""Replace personal numbers and dates by pseudonyms of the same format.

A value is checked first: payment cards by their check digit, telephone numbers
by length, dates by the calendar, internet addresses by their range.  A keyed
Feistel network then permutes the values of that format among themselves.  So a
pseudonym is itself a valid value, equal values have equal pseudonyms in all
documents, and different ones never meet.  Mail addresses have no fixed format;
the part before the ``@`` becomes a keyed hash.

Everything is a DataFrame expression, so texts never leave the JVM.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROUNDS = 8
_BEFORE, _AFTER = r"(?<![0-9A-Za-z]|[0-9][.-])", r"(?![0-9A-Za-z]|[.-][0-9])"
#: Patterns of what may be personal, in the order in which they are tried at a place.
PATTERNS = {
    "email": r"(?<![0-9A-Za-z._%+-])[0-9A-Za-z._%+-]{1,64}@[0-9A-Za-z-]{1,63}(?:\.[0-9A-Za-z-]{1,63}){1,8}",
    "date": _BEFORE + r"(?:[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{2}/[0-9]{2}/[0-9]{4}|[0-9]{2}\.[0-9]{2}\.[0-9]{4})"
            + r"(?:(?=[Tt][0-9]{2})|" + _AFTER + ")",  # a time may follow
    "phone": r"(?<![0-9A-Za-z])(?:\+[0-9]{1,3}[ .-]?\(?[0-9]{2,4}\)?(?:[ .-]?[0-9]{2,4}){2,3}"
             r"|(?:\([0-9]{3}\) ?|[0-9]{3}-)[0-9]{3}-[0-9]{4})" + _AFTER,
    "ip": _BEFORE + r"[0-9]{1,3}(?:\.[0-9]{1,3}){3}" + _AFTER,
    "card": _BEFORE + r"(?:[0-9]{13,19}|[0-9]{4}(?:[ -][0-9]{4}){3}(?:[ -][0-9]{3})?|[0-9]{4}[ -][0-9]{6}[ -][0-9]{5})"
            + _AFTER,
}
ANY = "|".join(f"(?:{p})" for p in PATTERNS.values())
#: Dates are permuted among 400 years of the calendar, which have 189 * 773 days.
FIRST_DAY, DAYS = "1700-01-01", (189, 773)


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """Use a value several times, but have it computed and planned once."""
    return F.element_at(F.transform(F.array(value), use), 1)


def feistel(value: Column, left: Column, right: Column, key: str, kind: str) -> Column:
    """Permute the numbers from 0 to ``left * right - 1``, of 18 digits at most.

    The number is split in two digits of bases ``left`` and ``right``.  Each
    round adds a keyed hash of one to the other, which could be undone, so no
    two numbers meet."""
    def hashed(half: Column, step: Column, base: Column) -> Column:
        digest = F.sha2(F.concat_ws(":", F.lit(key), F.lit(kind), left, right, step, half), 256)
        return F.pmod(F.conv(F.substring(digest, 1, 15), 16, 10).cast("long"), base)

    def turn(halves: Column, step: Column) -> Column:
        a, b = halves["a"], halves["b"]
        return F.when(step % 2 == 0, F.struct(F.pmod(a + hashed(b, step, left), left).alias("a"), b.alias("b"))) \
                .otherwise(F.struct(a.alias("a"), F.pmod(b + hashed(a, step, right), right).alias("b")))

    return _let(value, lambda v: F.aggregate(
        F.sequence(F.lit(1), F.lit(ROUNDS)),
        F.struct(F.call_function("div", v, right).alias("a"), F.pmod(v, right).alias("b")),
        turn, lambda h: h["a"] * right + h["b"]))


def permuted_digits(digits: Column, key: str, kind: str) -> Column:
    """Permute the strings of as many digits, up to 18, as ``digits`` has."""
    def tens(exponent: Column) -> Column:
        return F.rpad(F.lit("1"), exponent.cast("int") + 1, F.lit("0")).cast("long")

    def permute(d: Column) -> Column:
        size = F.length(d)
        bases = F.struct(tens(F.floor(size / 2)).alias("left"), tens(F.ceil(size / 2)).alias("right"))
        moved = _let(bases, lambda b: feistel(d.cast("long"), b["left"], b["right"], key, kind))
        return F.lpad(moved.cast("string"), size, F.lit("0"))

    return _let(digits, permute)


def luhn_digit(payload: Column) -> Column:
    """The check digit that makes a payment card's number of ``payload`` valid."""
    backwards = F.reverse(payload)

    def add(total: Column, place: Column) -> Column:
        digit = F.substr(backwards, place, F.lit(1)).cast("int")
        return total + F.when(place % 2 == 0, digit).when(digit > 4, 2 * digit - 9).otherwise(2 * digit)

    total = F.aggregate(F.sequence(F.lit(1), F.length(payload)), F.lit(0), add)
    return F.pmod(-total, F.lit(10)).cast("string")


def _in_format(value: Column, digits: Column) -> Column:
    """Write ``digits`` over those of ``value``, whose other characters stay."""
    def put(done: Column, char: Column) -> Column:
        is_digit = char.between("0", "9")
        return F.struct(F.concat(done["text"], F.when(is_digit, F.substr(digits, done["next"], F.lit(1)))
                                 .otherwise(char)).alias("text"),
                        (done["next"] + is_digit.cast("int")).alias("next"))

    return F.aggregate(F.split(value, ""), F.struct(F.lit("").alias("text"), F.lit(1).alias("next")), put,
                       lambda done: done["text"])


def _date(value: Column, pattern: str, key: str) -> Column:
    day = F.try_to_timestamp(value, F.lit(pattern)).cast("date")
    number = F.datediff(day, F.lit(FIRST_DAY).cast("date")).cast("long")
    bases = [F.lit(b).cast("long") for b in DAYS]
    moved = F.date_add(F.lit(FIRST_DAY).cast("date"), feistel(number, *bases, key, "date").cast("int"))
    return F.when(number.between(0, DAYS[0] * DAYS[1] - 1), F.date_format(moved, pattern))


def pseudonym(value: Column, key: str) -> Column:
    """A struct (kind, text) for a string that matches one of the patterns;
    null if it is not valid for its kind."""
    def with_digits(use: Callable[[Column], Column]) -> Column:
        return _let(F.regexp_replace(value, "[^0-9]", ""), use)

    def phone(digits: Column) -> Column:
        # What stands before the first separator of an international number is its country code, and stays.
        code = F.length(F.regexp_extract(value, r"^\+([0-9]{1,3})[^0-9]", 1))
        code = F.when(value.startswith("+"), F.greatest(code, F.lit(1))).otherwise(0)
        size = F.length(digits)
        moved = _let(code, lambda c: F.concat(F.substr(digits, F.lit(1), c),
                                              permuted_digits(F.substr(digits, c + 1, size), key, "phone")))
        return F.when(size.between(8, 15), _in_format(value, moved))

    def card(digits: Column) -> Column:
        payload = F.substr(digits, F.lit(1), F.length(digits) - 1)
        moved = _let(permuted_digits(payload, key, "card"), lambda m: F.concat(m, luhn_digit(m)))
        return F.when(luhn_digit(payload) == F.right(digits, F.lit(1)), _in_format(value, moved))

    def ip(octets: Column) -> Column:
        number = F.aggregate(octets, F.lit(0).cast("long"), lambda total, o: total * 256 + o)
        half = F.lit(65536).cast("long")
        return F.when(F.forall(octets, lambda o: o < 256), _let(feistel(number, half, half, key, "ip"), lambda moved: (
            F.concat_ws(".", *(F.pmod(F.shiftright(moved, bits), F.lit(256)) for bits in (24, 16, 8, 0))))))

    email = F.concat(F.lit("user-"), F.substring(F.sha2(F.concat(F.lit(f"{key}:email:"), F.lower(value)), 256), 1, 16),
                     F.regexp_extract(value, "@.*", 0))
    slashed = F.coalesce(_date(value, "dd/MM/yyyy", key), _date(value, "MM/dd/yyyy", key))

    def named(kind: str, text: Column) -> Column:
        return F.struct(F.lit(kind).alias("kind"), text.alias("text"))

    found = (F.when(F.contains(value, F.lit("@")), named("email", email))
             .when(value.rlike("^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), named("date", _date(value, "yyyy-MM-dd", key)))
             .when(F.contains(value, F.lit("/")), named("date", slashed))
             .when(value.rlike(r"^[0-9]{2}\.[0-9]{2}\.[0-9]{4}$"), named("date", _date(value, "dd.MM.yyyy", key)))
             .when(value.rlike(r"^[+(]|^[0-9]{3}-[0-9]{3}-[0-9]{4}$"), named("phone", with_digits(phone)))
             .when(F.contains(value, F.lit(".")), named("ip", _let(F.transform(
                 F.split(value, r"\."), lambda o: o.cast("long")), ip)))
             .otherwise(named("card", with_digits(card))))
    return _let(found, lambda f: F.when(f["text"].isNotNull(), f))


def pseudonymise(docs: DataFrame, key: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row for each document: doc_id, text with pseudonyms, and
    ``replaced``, an array of their kinds in the text's order.

    What fails its check stays as it is.  Dates written as day/month/year are
    read so where that gives a date, else as month/day/year.  A null text stays
    null with nothing replaced; rows that repeat get the same pseudonyms."""
    text = F.col("text")
    docs = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    # Most texts have neither digits nor an @, and are passed on as they are.
    found = docs.select("doc_id", "text", F.when(text.rlike("[0-9@]"), F.regexp_extract_all(text, F.lit(ANY), F.lit(0)))
                        .alias("values"))
    found = found.select("doc_id", "text", "values", F.transform("values", lambda v: pseudonym(v, key)).alias("new"))
    between = F.split(text, ANY, -1)  # one part more than there are values
    written = F.zip_with("values", "new", lambda v, n: F.coalesce(n["text"], v))
    whole = F.array_join(F.zip_with(between, written, lambda part, v: F.concat(part, F.coalesce(v, F.lit("")))), "")
    return found.select(
        "doc_id", F.when(F.size("values") > 0, whole).otherwise(text).alias("text"),
        F.coalesce(F.transform(F.array_compact("new"), lambda n: n["kind"]), F.array().cast("array<string>"))
        .alias("replaced"))
